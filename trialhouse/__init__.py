"""A PySpark data warehouse that tracks clinical studies from a public registry."""

__version__ = "0.1.0"
