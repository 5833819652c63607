"""Exceptions that callers can handle."""


class ShelfrankError(Exception):
    """Base class for all shelfrank errors."""


class NotFound(ShelfrankError, LookupError):
    """A lookup matched no stored row."""


class KeyViolation(ShelfrankError):
    """A batch would violate a primary key constraint. ``kind`` is ``null``, ``repeated`` or ``stored``."""

    def __init__(self, kind: str, key: dict[str, object]) -> None:
        super().__init__(f"batch refused because of a {kind} key, for example {key}")
        self.kind = kind


class MalformedInput(ShelfrankError):
    """An input is missing a column, or a value could not be parsed in strict mode."""


class ConcurrentUpdate(ShelfrankError):
    """A concurrent job modified the rows that an update was computed from. The job is safe to retry."""


class NotReady(ShelfrankError):
    """A step was started before its upstream dependency had finished."""


class IncompleteCopy(ShelfrankError):
    """The row count of a database import or export does not match its source."""
