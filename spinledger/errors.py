"""Exceptions for ingestion, data quality and table load failures."""


class FeedError(Exception):
    """Raised when a feed's input is invalid and cannot be ingested."""


class DataQualityError(Exception):
    """Raised when rows violate a data quality rule during a strict load."""

    def __init__(self, message: str, findings: int):
        super().__init__(message)
        self.findings = findings


class LoadError(Exception):
    """Raised when a table load fails. The table's existing rows are unchanged."""

    def __init__(self, table: str, cause: BaseException):
        super().__init__(f"could not load {table}: {cause}")
        self.table = table
