"""Custom exceptions that let callers distinguish library errors from Spark errors."""


class CartilhaError(ValueError):
    """Base class for the library's exceptions."""


class SchemaError(CartilhaError):
    """A table's schema is invalid."""


class MissingDataError(CartilhaError):
    """A table or rows required by a job are missing."""


class StaleLayerError(CartilhaError):
    """A stored layer is stale relative to its input, and the job may not use or overwrite it."""


class RowReconciliationError(CartilhaError):
    """A step that must preserve every row dropped or duplicated rows."""


class SizeLimitError(CartilhaError):
    """Data that must fit in a single process exceeds its size limit."""


class ConvergenceError(CartilhaError):
    """An iterative fit reached its iteration limit without converging."""
