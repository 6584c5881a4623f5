"""Text rules of the route finder as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the route finder's text rules define it: ASCII
# tab, line feed, vertical tab, form feed, carriage return, every Unicode
# space separator (\p{Z}, which includes the no-break space and the line and
# paragraph separators) and the byte-order mark.
WS_CLASS = r"\t\n\x{0B}\f\r\p{Z}\x{FEFF}"

# Collation for names that compare equal ignoring case, accents and trailing
# spaces (how the operational database compares place names and route ids).
FOLD = "UNICODE_CI_AI_RTRIM"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Trim all white space in ``WS_CLASS`` from both ends."""
    return F.regexp_replace(col_(c), rf"\A[{WS_CLASS}]+|[{WS_CLASS}]+\z", "")


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when nothing remains."""
    t = trim_space(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(c) -> Column:
    """True for NULL or text of white space only."""
    return col_(c).isNull() | (trim_space(c) == "")


def normalize_location(c) -> Column:
    """Lower-case, keep only a-z, 0-9 and white space, trim.

    Accented letters are deleted rather than folded and inner spaces stay as
    they are, which is how the matcher compares typed text with place names.
    """
    kept = F.regexp_replace(F.lower(col_(c)), rf"[^a-z0-9{WS_CLASS}]", "")
    return trim_space(kept)


def fold(c) -> Column:
    """The value under the case-, accent- and trailing-space-insensitive collation."""
    return F.collate(col_(c), FOLD)


def ci_key(c) -> Column:
    """Plain key for equality ignoring case and trailing spaces.

    A binary string, so joins and aggregations on it stay hash-based.
    """
    return F.lower(F.rtrim(col_(c)))


def canonical_route_id(c) -> Column:
    """Strip one ``_rev`` at the very end (``a_rev_rev`` gives ``a_rev``)."""
    return F.regexp_replace(col_(c), r"_rev\z", "")


def route_slug(from_c, to_c) -> Column:
    """Proposed id: ``from_to`` lower-cased, runs outside a-z, 0-9, _ become '-', end dashes dropped."""
    s = F.regexp_replace(F.lower(F.concat(col_(from_c), F.lit("_"), col_(to_c))), r"[^a-z0-9_]+", "-")
    return F.regexp_replace(s, r"\A-+|-+\z", "")


def fallback_route_id(route_id, origin, destination) -> Column:
    """A NULL or empty route id becomes ``origin_destination``."""
    r = col_(route_id)
    return F.when(r.isNull() | (r == ""), F.concat(col_(origin), F.lit("_"), col_(destination))).otherwise(r)


def split_list(c) -> Column:
    """Comma text to a list of trimmed, non-blank pieces; NULL gives an empty list."""
    parts = F.split(F.coalesce(col_(c), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: trim_space(x)), lambda x: x != "")


def contains_ci(c, text: str) -> Column:
    """Literal, case-insensitive containment (no wildcards)."""
    return F.contains(F.lower(col_(c)), F.lower(F.lit(text)))


def escape_like_backslash(text: str) -> str:
    """LIKE pattern where ``%`` and ``_`` stay wildcards and a backslash is literal."""
    return text.replace("\\", "\\\\")


def representative(df: DataFrame, name_col: str, out: str) -> DataFrame:
    """Group equal-under-``FOLD`` names; each group's smallest binary spelling.

    Returns (name, representative) for every distinct name.  Meant for small
    distinct sets (place names, route ids): the collated grouping sorts.
    """
    names = df.select(F.col(name_col).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    groups = names.groupBy(fold("_n").alias("_k")).agg(F.min("_n").alias(out))
    return (names.join(groups, fold(names["_n"]) == groups["_k"])
            .select(names["_n"].alias(name_col), groups[out]))
