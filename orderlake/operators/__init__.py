"""Reusable DataFrame -> DataFrame steps the reports and loads are built from."""
