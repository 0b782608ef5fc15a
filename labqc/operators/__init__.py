"""Reusable DataFrame transformations whose results do not depend on input partitioning."""
