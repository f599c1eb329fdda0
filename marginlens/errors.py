"""Exceptions that callers are expected to handle."""


class MarginLensError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SettingsError(MarginLensError, ValueError):
    """A setting is missing, unknown or outside its allowed range."""


class SchemaError(MarginLensError, ValueError):
    """A table is empty or missing required columns, or a file contains malformed records."""


class MissingInputError(MarginLensError, FileNotFoundError):
    """A stored input does not exist or was only partially written."""


class DataQualityError(MarginLensError, RuntimeError):
    """Rows failed one or more data quality checks."""
