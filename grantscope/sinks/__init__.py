"""Writers for the raw tables, marts and CSV exports."""
