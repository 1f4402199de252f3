"""Score requests with Spark and track the outcome of each request."""

__version__ = "0.1.0"
