"""Text normalisers used to match store names and group free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII spaces and no-break spaces (U+00A0), written as a Java regex escape.
_SPACE_RUN = r"[ \x{00A0}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces (U+0020 only); tabs and U+00A0 stay."""
    return F.trim(_col(c))


def fold_name(c: Column | str) -> Column:
    """Folded form: full Unicode lower case, outer ASCII spaces stripped."""
    return F.trim(F.lower(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Normal form: lower case, U+00A0 as a space, space runs collapsed, outer spaces stripped."""
    # Most names have single spaces only, and then folding does the same without a regular expression.
    uneven = _col(c).contains("  ") | _col(c).contains("\u00a0")
    return F.when(uneven, F.trim(F.regexp_replace(F.lower(_col(c)), _SPACE_RUN, " "))).otherwise(fold_name(c))


def leading_reason(c: Column | str) -> Column:
    """Text before the first ';' of a free-text reason, outer ASCII spaces stripped."""
    return F.trim(F.substring_index(_col(c), ";", 1))
