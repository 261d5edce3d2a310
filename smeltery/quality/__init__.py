"""Data quality checks, profiling and reconciliation for the CRM and ERP tables."""
