"""Exceptions that abort a job. Each leaves the target table unchanged."""


class IngestError(Exception):
    """Base class for errors that prevent source data from being published."""


class FetchError(IngestError):
    """Pages could not be fetched within the retry limit."""


class IncompleteSnapshotError(IngestError):
    """Listed pages are missing or corrupt, so a merge would delete valid rows."""


class EmptySnapshotError(IngestError):
    """The snapshot has no records, so a merge would empty the table."""


class KeyValidationError(IngestError):
    """A key column has null or duplicate values."""

    def __init__(self, column: str, null_count: int, duplicate_count: int):
        super().__init__(
            f"key gate failed on {column}: {null_count} null, {duplicate_count} repeated"
        )
        self.column = column
        self.null_count = null_count
        self.duplicate_count = duplicate_count
