"""Smeltery loads raw CRM and ERP extracts into a bronze, silver and gold warehouse on Spark."""

__version__ = "0.1.0"
