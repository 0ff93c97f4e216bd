"""Parsing of value cells.

A value cell counts as a number only when its whole text is a plain decimal
number, optionally signed, with an optional exponent and surrounding blanks.
Placeholders such as ``-``, ``X``, ``NaN``, thousands-grouped ``1,234`` or
flagged ``12p`` are not numbers; a bare cast would accept some of them (for
instance ``1d``), so the cast is guarded by the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The plain-number rule for value cells (ASCII digits, optional sign, decimal
# point, exponent and surrounding blanks), up to the very end of the text.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def is_plain_number(cell: Column) -> Column:
    """True when the text is a plain number, False otherwise (also for null)."""
    return F.coalesce(cell.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(cell: Column) -> Column:
    """The number written in ``cell`` as a double, or null when it is not a plain number."""
    return F.when(is_plain_number(cell), cell.try_cast("double"))  # the cast skips blanks around the number
