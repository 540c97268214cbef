"""Exceptions raised by aeromargin jobs."""


class AeromarginError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingColumnError(AeromarginError):
    """An input is missing a required column."""


class PolicyError(AeromarginError):
    """An allocation policy references an unknown bucket or weight."""


class DataQualityError(AeromarginError):
    """Data failed validation in strict mode or at a data quality gate."""


class StaleDataError(AeromarginError):
    """A stored table is stale and the job lacks the inputs needed to refresh it."""


class ArgumentError(AeromarginError, ValueError):
    """A job received an invalid argument."""
