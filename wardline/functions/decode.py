"""Turning concept codes into readable labels.

A label belongs to a column, not to a code: 1065 reads 'Yes' in one column and
'Present' in another, so every decode carries its own list of pairs. When a
list repeats a code the first label wins, as in a searched ``CASE``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import leading_number

Pairs = Sequence[tuple[int, str]]


def first_wins(pairs: Pairs) -> list[tuple[int, str]]:
    """Drop later repeats of a code, keeping the first label."""
    seen: set[int] = set()
    kept = []
    for code, label in pairs:
        if code not in seen:
            seen.add(code)
            kept.append((code, label))
    return kept


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_codes(col: Column | str, pairs: Pairs, default: str | None = "") -> Column:
    """Label of a coded column; NULL and unknown codes give ``default``.

    Built as one ``CASE`` so that it stays inside generated code.
    """
    c = _as_col(col)
    kept = first_wins(pairs)
    if not kept:
        return F.lit(default).cast("string")
    expr = None
    for code, label in kept:
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def decode_text_codes(col: Column | str, pairs: Pairs, default: str | None = "") -> Column:
    """Decode a code stored as text, compared as the number the text starts with.

    '105281,74250' decodes as 105281; text with no leading number reads as 0;
    NULL matches no code and so gives ``default``, as in a ``CASE``.
    """
    return decode_codes(leading_number(col), [(float(code), label) for code, label in pairs],
                        default)


def group_codes(col: Column | str, groups: Sequence[tuple[Iterable[int], str]],
                default: str | None = "") -> Column:
    """Map sets of codes to one label each; the first matching set wins."""
    c = _as_col(col)
    expr = None
    for codes, label in groups:
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def label_flag(col: Column | str, value: int = 1, yes: str = "Yes", no: str = "NO") -> Column:
    """``yes`` where the flag equals ``value``; anything else, NULL included, gives ``no``."""
    c = _as_col(col)
    return F.when(c == value, F.lit(yes)).otherwise(F.lit(no))
