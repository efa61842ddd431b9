"""Output sinks: catalog tables, CSV exports and shared scratch space."""
