"""Column expressions that read the fields of one raw log line.

A line is ``time<TAB>url<TAB>traffic<TAB>ip[<TAB>more...]``. Trailing empty
fields do not count (``a<TAB>b<TAB>`` has two fields, an empty line none), inner
empty fields do. All expressions are null-safe and never raise under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.config import TIME_PATTERN

# Optional sign then ASCII digits, anchored at both ends of the text.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_bigint(text: Column) -> Column:
    """Read text as a signed 64-bit integer, or null.

    Only an optional ``+``/``-`` followed by ASCII digits is accepted (leading
    zeros allowed); spaces, fractions, exponents and values outside the 64-bit
    range give null. ``try_cast`` alone would accept surrounding spaces, hence
    the pattern guard.
    """
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def log_fields(value: Column, max_fields: int | None = 5) -> Column:
    """Split a line on tabs after dropping trailing empty fields.

    With ``max_fields`` the last element keeps the unsplit remainder, which is
    enough to read the first ``max_fields - 1`` fields and to tell whether
    there are at least that many. An empty line gives an empty array.
    """
    trimmed = F.rtrim(F.coalesce(value, F.lit("")), F.lit("\t"))
    parts = F.split(trimmed, "\t", max_fields or -1)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(parts)


def content_key(url: Column, prefix: str):
    """Content type and id read from a URL relative to the site prefix.

    Returns ``(cms_type, cms_id, key_ok)``. When the URL contains the prefix,
    the text after its first occurrence is split on ``/`` with trailing empty
    segments dropped; with two or more segments the first is the type (case
    kept) and the second must be a strict integer, else ``key_ok`` is false and
    type and id are null. Fewer segments, or no prefix, give ``('', 0)``.
    """
    pos = F.instr(url, prefix)
    rest = F.substring(url, pos + F.lit(len(prefix)), 1 << 30)
    segments = F.split(F.rtrim(rest, F.lit("/")), "/", 3)
    keyed = F.coalesce((pos > 0) & (F.size(segments) >= 2), F.lit(False))
    cms_id_read = strict_bigint(F.get(segments, 1))
    key_ok = ~keyed | cms_id_read.isNotNull()
    cms_type = F.when(~keyed, F.lit("")).when(key_ok, F.get(segments, 0))
    cms_id = F.when(~keyed, F.lit(0).cast("bigint")).otherwise(cms_id_read)
    return cms_type, cms_id, key_ok


def day_key(time: Column) -> Column:
    """``yyyyMMdd`` from the first ten characters of the time text, hyphens
    removed; null when the text is shorter than ten characters."""
    return F.when(F.length(time) >= 10, F.replace(F.substring(time, 1, 10), F.lit("-"), F.lit("")))


def is_wall_clock(time: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` in ASCII digits."""
    return F.coalesce(time.rlike(TIME_PATTERN.replace("$", r"\z")), F.lit(False))
