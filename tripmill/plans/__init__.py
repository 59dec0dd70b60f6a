"""Batch jobs, with one package per subject area.

In each package, ``queries.py`` runs the jobs end to end on a dataset directory, and ``sql/``
contains the equivalent plain SQL that the tests use as a reference.
"""
