"""Output sinks for tables, CSV files and JSON documents."""
