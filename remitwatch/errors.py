"""Exceptions that callers can handle."""


class DataError(ValueError):
    """The input failed validation. Retrying with the same input will not help."""


class LeakageError(DataError):
    """The history overlaps in time with the rows it provides features for."""


class MissingInputError(FileNotFoundError):
    """A required log, model, threshold or upstream stage output is missing."""
