"""Symbols derived from file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def symbol_from_path(path: Column, keep_class_suffix: bool = False) -> Column:
    """The ticker of a per-symbol price file: its base name up to the first dot.

    ``stocks/X.A.csv`` and ``stocks/X.B.csv`` both give ``X``; case and
    characters such as ``#`` and ``+`` are kept. With ``keep_class_suffix``
    only the extension is removed, so the two share classes stay apart
    (``X.A`` and ``X.B``, matching listings spelled that way).
    """
    name = file_name(path)
    if keep_class_suffix:
        return F.regexp_replace(name, r"\.[^.]*$", "")
    return F.substring_index(name, ".", 1)
