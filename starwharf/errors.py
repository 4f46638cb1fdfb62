"""Exceptions raised by warehouse jobs."""


class WarehouseError(RuntimeError):
    """Base class for errors caused by invalid data or warehouse state."""


class SharedFolderError(WarehouseError):
    """The cluster has no shared directory configured that all executors can access."""


class IncompleteTableError(WarehouseError):
    """A table is missing or only partially written."""


class RowCountError(WarehouseError):
    """The row count of a written table does not match the expected count."""


class UnparseableValuesError(WarehouseError):
    """A strict rebuild found raw values that cannot be parsed as their column's type."""


class DataQualityError(WarehouseError):
    """A newly written table failed a data quality check."""
