"""Day-partitioned output tables and their layouts."""
