"""Exception types that a scheduler may need to handle separately."""


class ReconciliationError(RuntimeError):
    """Raised on a row count mismatch, such as between rows read and rows written."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table between this writer's read and commit."""
