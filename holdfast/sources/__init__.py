"""Sources and sinks: raw input files, JSON payloads, and the tables that jobs read and write."""
