"""Predictive, clustering and explanatory models. Results are deterministic across runs."""
