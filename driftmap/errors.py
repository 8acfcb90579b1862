"""Exceptions raised for invalid or rejected input."""


class InvalidInputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""
