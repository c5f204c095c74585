"""Sources and sinks: landing CSV lines, Parquet tables and named catalog tables."""
