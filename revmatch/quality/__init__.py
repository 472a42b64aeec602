"""Data quality checks for the models and profiling of the raw feeds."""
