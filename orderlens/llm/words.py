"""Words of a text, with built-in column functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL gives an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of the characters of the class ``separators``."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")
