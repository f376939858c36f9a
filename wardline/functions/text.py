"""Text helpers that follow the host's comparison rules.

The host compares text without case and ignores trailing spaces, while leading
spaces count. Returned values stay as stored unless a helper says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_text(col: Column | str) -> Column:
    """Upper-cased text with trailing spaces removed, for host-style equality."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def loose_in(col: Column | str, values: Iterable[str]) -> Column:
    """True when ``col`` equals one of ``values`` ignoring case and trailing spaces."""
    return loose_text(col).isin([v.upper().rstrip(" ") for v in values])


def trimmed_key(col: Column | str) -> Column:
    """Lower-cased text trimmed of surrounding spaces, for type names and codes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def leading_number(col: Column | str) -> Column:
    """The number a host reads from text: its leading numeric prefix.

    Leading spaces are skipped; text with no leading number reads as 0 and
    NULL stays NULL ('105281,74250' gives 105281, 'x' and '' give 0).
    """
    c = F.col(col) if isinstance(col, str) else col
    prefix = F.regexp_extract(c, r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", 1)
    value = F.coalesce(prefix.try_cast("double"), F.lit(0.0))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(value)


def viral_copies(col: Column | str) -> Column:
    """Copies that a viral load result states; NULL if it can't be read.

    Case, white space and commas don't matter. '1,200' gives 1200, '<50' gives
    50, and any mention of LDL or 'Low Detectable Level' gives 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.upper(c), r"[\s,]", "")
    number = F.regexp_extract(text, r"^<?(\d+(\.\d+)?)$", 1).try_cast("double")
    return F.when(text.contains("LDL") | (text == "LOWDETECTABLELEVEL"), 0.0).otherwise(number)
