"""Analyses of test failures over time and by laboratory, instrument, plate and error code."""
