"""The three published error reports, their drill-downs, and the unified error events table."""
