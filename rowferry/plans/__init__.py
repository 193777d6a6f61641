"""Plan key ranges for partitioned table reads, and report their skew and coverage."""
