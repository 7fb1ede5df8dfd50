"""Sources and sinks: the CSV landing folder, the raw external table, the
date-partitioned ORC layer tables, the summary text table and CSV exports."""
