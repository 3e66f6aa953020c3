"""Graph analysis of flows between hosts."""
