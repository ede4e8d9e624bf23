"""Exceptions that abort a job."""


class MissingInputError(RuntimeError):
    """A job's input is missing; the message names the upstream stage that produces it."""


class UnreadableFileError(ValueError):
    """An explicitly requested file is empty, corrupt or in an unsupported format."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""
