"""The exception raised when an iterative algorithm fails to converge."""


class ConvergenceError(RuntimeError):
    """An iterative algorithm reached its iteration limit. No partial result is returned."""
