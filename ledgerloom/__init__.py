"""Load, maintain, validate and analyse ERP tables on Apache Spark."""

__version__ = "0.1.0"
