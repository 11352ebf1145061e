"""Exceptions raised when a job fails validation."""


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""

    def __init__(self, table: str, column: str, file: str | None = None) -> None:
        super().__init__(
            f"{table} lacks the column {column}" + (f" in {file}" if file else "")
        )
        self.table, self.column = table, column


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count drops or duplicates rows."""
