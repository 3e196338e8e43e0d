"""Custom exceptions raised by the jobs."""


class LakeError(RuntimeError):
    """Raised when a job aborts to prevent data loss or incorrect results."""


class RowCountMismatchError(LakeError):
    """Raised when the row count read back after a write differs from the expected count."""


def validate_row_count(dataset_name: str, expected: int, actual: int) -> None:
    """Raise `RowCountMismatchError` if the actual and expected row counts differ."""
    if expected != actual:
        raise RowCountMismatchError(
            f"{dataset_name}: expected {expected} rows, found {actual}"
        )
