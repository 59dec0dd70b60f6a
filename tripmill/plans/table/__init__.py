"""Load, update and maintain the month-partitioned trip table and the zone table."""
