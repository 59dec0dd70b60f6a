"""Readers and writers: raw files, the zone CSV, stored tables, job outputs and the ledger."""
