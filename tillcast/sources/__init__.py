"""Sources and sinks: topics, input tables and tables maintained by jobs."""
