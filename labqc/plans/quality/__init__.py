"""Data quality checks that quantify what the reports drop, duplicate or leave unvalidated."""
