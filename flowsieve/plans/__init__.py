"""Jobs that read sources or warehouse tables, apply operators and write the results."""
