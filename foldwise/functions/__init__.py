"""Column expressions for text, images, vectors and votes. They learn nothing and start no job."""
