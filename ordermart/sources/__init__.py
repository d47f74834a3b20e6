"""Sources and sinks: raw tables, CSV landing, dated snapshots and strict typing."""
