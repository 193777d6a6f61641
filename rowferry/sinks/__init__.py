"""Sinks that write rows to named files, which become visible only on commit."""
