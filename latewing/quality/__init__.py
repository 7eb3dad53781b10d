"""Data quality checks for landing files and for the records each layer drops or accepts."""
