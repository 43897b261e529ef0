"""Turn football providers' JSON feeds into raw, silver and gold tables with PySpark."""

__version__ = "0.1.0"
