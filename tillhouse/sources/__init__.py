"""Sources and sinks: input tables, lake datasets, catalog tables, CSV and file metadata."""
