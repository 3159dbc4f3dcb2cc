"""Writers for tables, dated snapshots and search indices."""
