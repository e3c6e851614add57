"""Exceptions that report problems with a job's input to the operator."""


class CreditloomError(Exception):
    """Base class for this package's exceptions."""


class SchemaError(CreditloomError, ValueError):
    """A table is missing required columns or has duplicate column names."""


class MalformedExportError(CreditloomError, ValueError):
    """A CSV export contains malformed records, so its Bronze table was not overwritten."""


class MissingTableError(CreditloomError, FileNotFoundError):
    """A table, monthly partition or model expected from an upstream stage is missing."""


class NoDataError(CreditloomError, RuntimeError):
    """A table exists but has no rows for the job to process."""


class StageFailedError(CreditloomError, RuntimeError):
    """A stage failed after exhausting its retries, so downstream stages were not started."""
