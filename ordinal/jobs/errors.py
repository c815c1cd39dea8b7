"""Exceptions raised by batch jobs."""


class ValidationError(RuntimeError):
    """Raised when a job's output fails validation against its input."""
