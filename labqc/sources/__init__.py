"""Data sources and sinks. All paths are URIs on a file system accessible to Spark."""
