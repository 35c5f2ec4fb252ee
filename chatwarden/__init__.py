"""Chat moderation and order-feed processing as Spark batch and streaming jobs."""

__version__ = "0.1.0"
