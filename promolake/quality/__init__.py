"""Data quality checks, failing-row reports and table profiling."""
