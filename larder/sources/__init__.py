"""Reading tables with schema checks, and writing tables and snapshots."""
