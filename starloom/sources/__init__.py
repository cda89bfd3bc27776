"""Readers for source extracts and tables, and warehouse storage."""
