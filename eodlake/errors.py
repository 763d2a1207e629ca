"""Exceptions for job failures that an operator can act on."""


class LakeError(Exception):
    """Base class of all errors raised by this package."""


class NoDataError(LakeError):
    """A job's input tier has no data to process."""


class ValidationError(LakeError):
    """A load failed pre-publish validation."""


class PublishError(LakeError):
    """The warehouse did not receive the rows that were sent to it."""
