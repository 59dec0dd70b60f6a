"""User-facing exceptions with actionable error messages."""


class TripmillError(Exception):
    """Base class for exceptions raised explicitly by this library."""


class ArgumentError(TripmillError, ValueError):
    """A date, name or number passed to a job is invalid."""


class MissingInputError(TripmillError, FileNotFoundError):
    """A required file, table, version or output does not exist."""


class SchemaError(TripmillError, ValueError):
    """An input's schema is incompatible with the job or the table."""


class ConcurrentModificationError(TripmillError):
    """A concurrent writer committed first. Nothing was changed, so the job can be retried."""
