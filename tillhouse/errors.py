"""Exceptions that jobs raise for expected failures."""


class TillhouseError(Exception):
    """Base class for all exceptions defined by this library."""


class InvalidArgument(TillhouseError, ValueError):
    """A job received an invalid argument value."""


class SchemaMismatch(TillhouseError):
    """An input is missing a declared column or stores it with a different type."""


class UnsupportedLayout(TillhouseError):
    """No writer on this cluster supports the format, codec or compression level."""


class UnsupportedStore(TillhouseError):
    """Python tasks have no client for the path's storage backend."""


class VerificationFailed(TillhouseError):
    """Stored data does not match its source."""


class IncompleteTransaction(TillhouseError):
    """A table has a transaction that is still in progress or was interrupted."""


class MissingSetting(TillhouseError):
    """A required setting with no safe default was not provided."""
