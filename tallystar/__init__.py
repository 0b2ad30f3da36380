"""Star-schema loads, data-quality checks and statistical studies as PySpark jobs."""

__version__ = "0.1.0"
