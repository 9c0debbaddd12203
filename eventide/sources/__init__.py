"""Table scans, declared-schema file reads, sinks and connectors."""
