"""Readers for export tables, delimited files and spreadsheet workbooks."""
