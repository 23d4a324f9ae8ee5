"""Exceptions that callers may want to handle."""


class InputError(ValueError):
    """Raised when an input violates a constraint that the job depends on."""
