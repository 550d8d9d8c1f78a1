"""Custom exceptions raised by the library."""


class SchemaError(ValueError):
    """A required column is missing or has an invalid type or name."""


class SettingsError(ValueError):
    """Run parameters conflict with each other or with the earlier run being resumed."""


class NotPublishedError(FileNotFoundError):
    """The requested output has not been fully written."""
