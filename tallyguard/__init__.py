"""Transaction-risk analytics on Spark: medallion tables, quality rules, masking and fraud scores."""

__version__ = "0.1.0"
