"""Exceptions for expected job failures."""


class CasemillError(Exception):
    """Base class for all data errors raised by this package."""


class SourceMissingError(CasemillError, FileNotFoundError):
    """A source path or a stored table does not exist."""


class NoSheetsError(CasemillError, ValueError):
    """The source exists but contains no sheets."""


class ColumnError(CasemillError, ValueError):
    """The input is missing a required column, or two of its columns have the same standardized name."""


class TableExistsError(CasemillError, FileExistsError):
    """The target table already exists and the write mode is fail-if-exists."""


class IntegrityError(CasemillError):
    """The model violates a required-column, primary key or foreign key constraint."""


class PublishError(CasemillError):
    """One or more reports could not be published."""


class RunSupersededError(CasemillError):
    """A stopped run cannot resume, because a later run has written to the same target."""


class RunSettingsError(CasemillError, ValueError):
    """A stopped run cannot resume, because it was started with a different source or settings."""
