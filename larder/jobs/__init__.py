"""Jobs that write curated tables: single-table jobs and the two curation jobs."""
