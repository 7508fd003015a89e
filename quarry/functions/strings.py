"""String columns: ASCII-only case folding, LIKE search, URL quoting, formatting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_FOLD = str.maketrans(_UPPER, _LOWER)


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is.

    ``lower`` would fold accented capitals too, which the registry search
    must not do (``é`` does not match ``É``).
    """
    return F.translate(col, _UPPER, _LOWER)


def contains_pattern(term: str) -> str:
    """LIKE pattern matching ``term`` anywhere, ASCII case folded.

    ``%`` and ``_`` in the term stay wildcards. Spark's LIKE treats ``\\`` as
    its escape character, so each backslash is doubled to make it literal.
    """
    folded = term.translate(_FOLD).replace("\\", "\\\\")
    return f"%{folded}%"


def like_contains(col: Column, term: str | None) -> Column:
    """True where ``col`` contains ``term`` under registry search rules.

    An empty or missing term matches every row (nulls included); otherwise a
    null value never matches.
    """
    if not term:
        return F.lit(True)
    return F.coalesce(ascii_lower(col).like(contains_pattern(term)), F.lit(False))


# Bytes that URL quoting leaves as they are: letters, digits and these marks.
URL_SAFE_MARKS = "_.-~/"


def url_quote(col: Column) -> Column:
    """Percent-encode the UTF-8 bytes of ``col``.

    Spark's ``url_encode`` is form encoding (space as ``+``, ``*`` and ``~``
    handled differently); it is mapped to path quoting where letters, digits
    and ``_ . - ~ /`` stay and every other byte is ``%XX``.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    encoded = F.replace(encoded, F.lit("%2F"), F.lit("/"))
    return encoded


def percent_text(col: Column, digits: int = 2) -> Column:
    """``100 * col`` rounded half away from zero, with a ``%`` sign; '' for null."""
    value = F.round(col.cast("decimal(38,18)") * F.lit(100), digits)
    return F.coalesce(F.concat(F.format_number(value, digits).alias("v"), F.lit("%")), F.lit(""))
