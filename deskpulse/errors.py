"""Exceptions that fail a job."""


class NotReadyError(RuntimeError):
    """The input is missing, stale, incomplete or empty; the job may succeed once it is redelivered."""


class SchemaDriftError(NotReadyError):
    """An input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(
            f"Schema drift in {source}: required columns {missing} are missing"
        )
        self.source = source
        self.missing = missing


class InconsistentTotalsError(RuntimeError):
    """Totals do not reconcile across tables built from the same cases."""
