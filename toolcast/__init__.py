"""Purchase-history features, reports and upgrade models for tool franchises, built on PySpark."""

__version__ = "0.1.0"
