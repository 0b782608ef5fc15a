"""Exceptions that callers can handle."""


class LabqcError(Exception):
    """Base class of every error raised by this library."""


class InputError(LabqcError):
    """A required input table, column or setting is missing or invalid."""


class TransferError(LabqcError):
    """Publishing or copying a table failed after all retries."""


class ConvergenceError(LabqcError):
    """An iterative job reached its iteration limit without converging."""
