"""Normalisation of user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    nullif,
    substring_index,
    trim,
)


def normalise_text(text: Column | str) -> Column:
    """Lowercase text and trim spaces; tabs and non-breaking spaces are preserved."""
    return lower(trim(text))


def normalise_label(text: Column | str) -> Column:
    """Lowercase and trim a label, returning null if it is blank."""
    return lower(nullif(trim(text), lit("")))


def parent_folder(path: Column | str) -> Column:
    """Return a path up to and including its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))
