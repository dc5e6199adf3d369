"""Writers for the day-partitioned tables and for file outputs."""
