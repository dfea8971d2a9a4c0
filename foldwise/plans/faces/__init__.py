"""Face images: clustering, recognition and anomaly scoring."""
