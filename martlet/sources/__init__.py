"""Sources and sinks: event shard scans, versioned mart tables and CSV exports."""
