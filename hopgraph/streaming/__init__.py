"""Structured Streaming jobs that monitor a directory of Parquet files and incrementally update a stored result."""
