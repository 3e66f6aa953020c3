"""Exceptions for job failures that an operator can act on."""


class FlowsieveError(Exception):
    """Base class for errors that the library raises explicitly."""


class ConfigurationError(FlowsieveError):
    """A required setting is missing or conflicts with the stored state."""


class MissingInputError(FlowsieveError):
    """An input source, table or model is missing or incomplete."""


class StageError(FlowsieveError):
    """A pipeline stage failed; the original exception is chained as the cause."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class PublishError(FlowsieveError):
    """The database is unreachable or cannot accept the requested write."""


class VerificationError(FlowsieveError):
    """A job's output failed verification."""
