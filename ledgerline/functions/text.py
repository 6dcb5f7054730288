"""Text helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java's Unicode-aware \s plus separators).
_EDGE_WS = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends (like Python's ``str.strip()``).

    Spark's ``trim`` removes only the space character and would keep tabs,
    newlines and no-break spaces.
    """
    return F.regexp_replace(col, _EDGE_WS, "")


def yes_no_flag(col: Column) -> Column:
    """``yes`` or ``no`` after stripping white space and lower-casing; else null."""
    norm = F.lower(strip_ws(col))
    return F.when(norm.isin("yes", "no"), norm)
