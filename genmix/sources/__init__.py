"""Reading tables and landed XML reports; publishing and reading snapshots."""
