"""Intermediate report results, for tracing an unexpected value to the step that produced it.

Each job runs the reports' own transformations over the full feed and returns one step's output.
"""
