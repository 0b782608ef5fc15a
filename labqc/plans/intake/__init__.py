"""Validate and load the CSV files that laboratories deliver for either feed."""
