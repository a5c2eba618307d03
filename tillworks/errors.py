"""Exceptions that callers are expected to handle."""


class TargetExistsError(Exception):
    """Raised when the write target exists and the save mode is neither overwrite nor append."""


class SettingsError(Exception):
    """Raised when a required setting is missing."""
