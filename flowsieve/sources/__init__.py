"""Data sources and sinks: input tables, CSV files, warehouse tables and SQL databases."""
