"""Source data profiling to guide star schema design and assess data quality."""
