"""Sources and sinks: extract readers, table storage and stored layouts."""
