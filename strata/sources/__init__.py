"""Sources and sinks: delivery parsing, table storage, views and audits."""
