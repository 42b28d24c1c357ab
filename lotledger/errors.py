"""User-facing errors raised by jobs."""


class InputError(ValueError):
    """Raised when an input is missing or lacks data that the job requires."""
