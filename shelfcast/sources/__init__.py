"""Readers for landing tables, raw file folders, workbooks, CSV and API responses."""
