"""Document fingerprints from closed syncmers.

A text is read as words.  Every run of four words has three inner word pairs; the run
is an anchor when the pair with the least hash is its first or its last.  Whether a run
is an anchor depends on its own words alone, so a shared passage has the same anchors
in every document, at the same distances.  The fingerprint keeps the least anchor
codes, a uniform sample by which two documents' anchor sets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 24
KEPT = 64
DIGITS = 10


def word_codes(text: Column) -> Column:
    """Hash of every word; longer runs without white space count as several words."""
    return F.transform(F.regexp_extract_all(text, F.lit(rf"\S{{1,{LONGEST_WORD}}}"), F.lit(0)), lambda w: F.xxhash64(w))


def pair_codes(words: Column) -> Column:
    """Hash of every word with the one behind it; the last word stands alone."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def anchors(pairs: Column) -> Column:
    """Array of (at, code): the anchors among word pairs ``pairs``, by the number of their first word.

    Texts under four words have one anchor, the whole text; those without words none.
    """
    at = F.sequence(F.lit(0), F.size(pairs) - 4)
    first, middle, last = (lambda i: F.get(pairs, i)), (lambda i: F.get(pairs, i + 1)), (lambda i: F.get(pairs, i + 2))
    edge = F.filter(at, lambda i: (middle(i) >= first(i)) | (middle(i) >= last(i)))
    many = F.transform(edge, lambda i: F.struct(i.alias("at"), F.xxhash64(first(i), last(i)).alias("code")))
    few = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(pairs).alias("code")))
    return F.when(F.size(pairs) >= 4, many).when(F.size(pairs) > 0, few).otherwise(F.array().cast("array<struct<at:int,code:bigint>>"))


def with_fingerprint(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the KEPT least distinct anchor codes of a whole text, each as DIGITS hex digits.

    Equal texts have equal fingerprints.  Null, empty and blank texts have an empty one.
    """
    words, pairs = f"_{out}_words", f"_{out}_pairs"
    least = F.slice(F.sort_array(F.array_distinct(F.transform(anchors(F.col(pairs)), lambda a: F.shiftrightunsigned(a["code"], 64 - 4 * DIGITS)))), 1, KEPT)
    return (docs.withColumn(words, word_codes(F.coalesce(F.col(text_col), F.lit("")))).withColumn(pairs, pair_codes(F.col(words)))
            .withColumn(out, F.array_join(F.transform(least, lambda c: F.lpad(F.hex(c), DIGITS, "0")), "")).drop(words, pairs))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, 0 to 1; two empty fingerprints are alike."""
    x, y = (F.regexp_extract_all(f, F.lit(f".{{{DIGITS}}}"), F.lit(0)) for f in (a, b))
    least = F.slice(F.sort_array(F.array_union(x, y)), 1, KEPT)
    common = F.size(F.array_intersect(least, F.array_intersect(x, y)))
    return F.when(a == b, 1.0).otherwise(common / F.greatest(F.size(least), F.lit(1)))
