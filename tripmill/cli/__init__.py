"""Command-line interface for running the jobs against live tables, files and ledgers.

Each command is a public function in ``tables``, ``daily``, ``ledger``, ``streams`` or
``datasets``. Its docstring provides the help text, and its keyword parameters define the options.
"""

from tripmill.cli.parser import main

__all__ = ["main"]
