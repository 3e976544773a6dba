"""Payment screening, user risk and data-quality jobs for PySpark."""

__version__ = "0.2.0"
