"""Maintenance of the performance ledger across deployments, and job reports built on it.

In a ledger populated from the compute service, ``duration_seconds`` holds compute-unit (DCU)
seconds. It measures cost, not elapsed time.
"""
