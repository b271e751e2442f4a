"""Writers for partitioned tables, published snapshots and key-based upserts."""
