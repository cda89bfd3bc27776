"""Starloom builds a validated star schema and reports from CRM and ERP extracts using Spark."""

__version__ = "0.1.0"
