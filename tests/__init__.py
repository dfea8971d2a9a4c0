import os

# Prevent idle BLAS threads from busy-waiting on the cores that local Spark tasks need.
os.environ.setdefault("OPENBLAS_THREAD_TIMEOUT", "8")
