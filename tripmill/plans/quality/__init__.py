"""Validation, auditing and profiling of raw files, the zone lookup and job outputs."""
