"""Operational reports on job retries, failures, settings, capacity and missed runs.

The ledger holds only the final attempt of each job in a successful run. These reports read the
scheduler and compute service records instead, which include every attempt.
"""
