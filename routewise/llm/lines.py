"""Repeated and nearly repeated lines across documents, by a segment-partition edit join.

Lines within ``edits`` edits of each other must share one of ``edits + 1`` even
segments, moved by a few characters at most.  Every distinct line is indexed by the
segments of its own length and probes the places where shorter or equal lines could
have theirs; pairs that share a segment are verified by a banded bit-parallel edit
distance.  For a single edit, lines that share a segment are not paired: the place where
they may differ is narrowed down piece by piece, which leaves families of lines that
differ in one character only.  Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.components import connected_components
from routewise.llm.joins import broadcast_if_small
from routewise.session import materialize, scratch_path

EDITS = 1
LEAST_CHARS = 16
COPIES = 6
PIECES = 16

# Roles of a line towards the one it is compared with.
SAME, SHORT, LONG = range(3)


def edit_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two character arrays, or more than ``edits`` where it exceeds that.

    Both must have more than ``edits`` characters and lengths at most ``edits`` apart.
    Bit k of a vector stands for row j - edits + k in column j of the distance matrix.
    """
    width = 2 * edits + 1
    ones = (1 << width) - 1

    def invert(x: Column) -> Column:
        return x.bitwiseXOR(F.lit(ones))

    def match(s: Column, j: Column) -> Column:
        here = F.get(b, j - 1)
        equal = sum((F.when(F.get(a, j - edits + k - 1) == here, 1 << k).otherwise(0) for k in range(width)), F.lit(0))
        return F.struct(s["up"].alias("up"), s["down"].alias("down"), s["score"].alias("score"), equal.alias("equal"))

    def diagonal(s: Column) -> Column:
        carried = (s["equal"].bitwiseAND(s["up"]) + s["up"]).bitwiseAND(F.lit(ones)).bitwiseXOR(s["up"])
        return F.struct(s["up"].alias("up"), s["down"].alias("down"), s["score"].alias("score"),
                        carried.bitwiseOR(s["equal"]).bitwiseOR(s["down"]).alias("same"))

    def advance(s: Column, j: Column) -> Column:
        right_up = s["down"].bitwiseOR(invert(s["same"].bitwiseOR(s["up"])))
        right_down = s["same"].bitwiseAND(s["up"])
        shifted = F.shiftright(s["same"], 1)
        last = F.size(a) - j + edits
        score = F.when(last >= 2 * edits, s["score"] + 1 - F.getbit(s["same"], F.lit(2 * edits))).otherwise(
            s["score"] + F.getbit(right_up, last) - F.getbit(right_down, last))
        return F.struct(right_down.bitwiseOR(invert(shifted.bitwiseOR(right_up))).alias("up"),
                        shifted.bitwiseAND(right_up).alias("down"), score.alias("score"))

    def then(state: Column, step) -> Column:
        # Bind an intermediate struct once instead of repeating its expression.
        return F.element_at(F.transform(F.array(state), step), 1)

    start = F.struct(F.lit(ones ^ ((1 << edits) - 1)).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("score"))
    return F.aggregate(F.sequence(F.lit(1), F.size(b)), start,
                       lambda s, j: then(then(match(s, j), diagonal), lambda t: advance(t, j)), lambda s: s["score"])


def _segment_keys(line: Column, edits: int) -> tuple[Column, Column]:
    """Keys of a line's own segments, and of the places where other lines' segments may lie in it.

    A probe also tells whether it looks for shorter lines.
    """
    parts = edits + 1

    def key(i: int, length: Column, moved: int) -> Column:
        size, longer = F.floor(length / parts), length % parts
        start = size * i + F.greatest(F.lit(0), F.lit(i - parts) + longer)
        size = size + F.when(longer >= parts - i, 1).otherwise(0)
        return F.xxhash64(F.lit(i), length, line.substr((start + moved + 1).cast("int"), size.cast("int")))

    own = [key(i, F.length(line), 0) for i in range(parts)]
    # An edit before a segment moves it, one behind it does not; both kinds share the same allowance.
    probes = [F.struct(key(i, F.length(line) - less, moved).alias("key"), F.lit(less > 0).alias("shorter")) for less in range(parts)
              for i in range(parts) for moved in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1)]
    return F.array(*own), F.array_distinct(F.array(*probes))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Links (a, b), both ways, between different lines at most ``edits`` edits apart.

    ``lines`` has one row per distinct line: line_id and line.  Lines under
    ``LEAST_CHARS`` characters have no links: one edit changes too much of them.
    """
    spark = lines.sparkSession
    long = lines.where(F.length("line") >= LEAST_CHARS)
    own, probes = _segment_keys(F.col("line"), edits)
    index = long.select(F.explode(own).alias("key"), F.col("line_id").alias("a"))
    probe = long.select(F.inline(probes), F.col("line_id").alias("b"))
    folder = scratch_path(spark, "line-pairs")
    # Lines of equal length probe each other; one of the two finds is enough.
    index.join(probe, "key").where("shorter OR a < b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(folder)
    pairs = spark.read.parquet(folder)
    wanted = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct())
    texts = long.join(wanted, "line_id", "left_semi").select("line_id", F.split("line", "").alias("chars"))
    chars = (pairs.join(texts.select(F.col("line_id").alias("a"), F.col("chars").alias("x")), "a")
             .join(texts.select(F.col("line_id").alias("b"), F.col("chars").alias("y")), "b"))
    near = materialize(chars.where(F.abs(F.size("x") - F.size("y")) <= edits)
                       .where(edit_distance(F.col("x"), F.col("y"), edits) <= edits).select("a", "b"))
    return near.union(near.select("b", "a"))


def _pieces(role: Column, mark: Column, start: Column, size: Column, count: int, places: list[Column] | None = None) -> Column:
    """The pieces of a line's open part that may hold the edit, each with a hash of all that is outside it.

    ``size`` counts the places of an edit.  The shorter line of a pair has one character
    less there, so what follows its piece starts one character earlier.
    """
    width = F.ceil(size / count).cast("int")

    def piece(q: Column) -> Column:
        end = F.least((q + 1) * width, size)
        before = F.col("line").substr(start + 1, q * width)
        after = F.col("line").substr(start + end + 1 - (role == SHORT).cast("int"), size - end)
        return F.struct(role.alias("role"), F.xxhash64(mark, q, before, after).alias("mark"), (start + q * width).cast("int").alias("start"),
                        (end - q * width).cast("int").alias("size"))

    return F.array(*map(piece, places)) if places else F.transform(F.sequence(F.lit(0), F.ceil(size / width).cast("int") - 1), piece)


def _met(rows: DataFrame) -> DataFrame:
    """The rows whose mark another line has too, in the other role where roles differ."""
    both = (F.min("role") == SAME) & (F.count("*") > 1) | (F.min("role") == SHORT) & (F.max("role") == LONG)
    marks = materialize(rows.groupBy("mark").agg(both.alias("met")).where("met").select("mark"))
    return rows.join(broadcast_if_small(marks), "mark", "left_semi")


def line_families(lines: DataFrame) -> DataFrame:
    """(family, line_id): different lines that are all one edit apart, every such pair in exactly one family.

    Lines that differ in one replaced character form one family of any size; a line and
    the one it becomes by an insertion are a family of two.  ``lines`` is as for
    ``similar_lines``.
    """
    long = lines.where(F.length("line") >= LEAST_CHARS)
    length = F.length("line")
    # The two segments: the edit is in one of them, and the other is shared.
    halves = [_pieces(F.lit(role), F.xxhash64(F.lit(role == SAME), length - int(role == LONG)), F.lit(0), length + int(role == SHORT), 2,
                      [F.lit(0), F.lit(1)]) for role in (SAME, SHORT, LONG)]
    open_parts = materialize(_met(long.select("line_id", F.inline(F.concat(*halves)))))
    rows = materialize(long.join(broadcast_if_small(open_parts), "line_id"))
    while rows.agg(F.max("size")).first()[0] not in (None, 1):
        pieces = _pieces(F.col("role"), F.col("mark"), F.col("start"), F.col("size"), PIECES)
        rows = materialize(_met(rows.select("line_id", "line", F.inline(pieces))))
    near = edit_distance(F.split("line", ""), F.split("other", ""), 1) <= 1
    same = rows.where(F.col("role") == SAME).select("mark", "line_id", "line")
    first = same.groupBy("mark").agg(F.min(F.struct("line_id", "line")).alias("first")).select("mark", F.col("first.line").alias("other"))
    replaced = same.join(first, "mark").where(near).select(F.col("mark").alias("family"), "line_id")
    short, longer = (rows.where(F.col("role") == role) for role in (SHORT, LONG))
    inserted = (short.select("mark", F.col("line_id").alias("a"), "line").join(longer.select("mark", F.col("line_id").alias("b"), F.col("line").alias("other")), "mark")
                .dropDuplicates(["a", "b"]).where(near).select(F.xxhash64("a", "b").alias("family"), F.explode(F.array("a", "b")).alias("line_id")))
    return replaced.union(inserted)


def repeated_lines(docs: DataFrame, edits: int = EDITS, copies: int = COPIES, id_col: str = "doc_id", text_col: str = "text",
                   classes: bool = True) -> DataFrame:
    """One row per document: doc_id, n_lines, n_links, ``removed`` (the numbers of lines to drop) and ``classes``.

    ``classes`` has (at, class_id) for every line that another document has too or that
    is near another line.  Equal lines, and those linked by steps of at most ``edits``
    edits, are one class; its id is the least xxhash64 of its lines, which names its
    representative.  Without ``classes`` the column is left out, which saves work.

    What is removed is a choice apart: equal lines and those at most ``edits`` edits
    apart count together, and where they occur more than ``copies`` times, the first
    occurrence (least document, then line) stays and the others go.  Fewer copies are
    often quotations that belong to their text.  n_links counts the different lines near
    the document's lines.  Blank lines always stay and have no class.  A null text has no
    lines; documents that repeat an id are treated as one; an empty table gives no rows.
    """
    spark = docs.sparkSession
    lines = (docs.where(F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("at", "line")))
    folder = scratch_path(spark, "lines")
    (lines.where("trim(line) != ''").groupBy("line").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
     .select(F.xxhash64("line").alias("line_id"), "line", "copies", "first_doc", "last_doc").write.parquet(folder))
    distinct = spark.read.parquet(folder)
    facts = distinct.select("line_id", "copies", "first_doc", "last_doc")
    texts = distinct.select("line_id", "line")
    families = line_families(texts) if edits == 1 else (
        similar_lines(texts, edits).where("a < b").select(F.xxhash64("a", "b").alias("family"), F.explode(F.array("a", "b")).alias("line_id")))
    families = materialize(families.join(facts, "line_id").drop("last_doc"))
    whole = families.groupBy("family").agg(F.count("*").alias("lines"), F.sum("copies").alias("all_copies"), F.min("line_id").alias("least"),
                                           F.min(F.struct("first_doc", "line_id")).alias("first"))
    met = materialize(families.join(whole, "family"))
    around = (met.groupBy(F.col("line_id").alias("a")).agg(F.sum(F.col("lines") - 1).alias("links"), F.sum(F.col("all_copies") - F.col("copies")).alias("near_copies"),
                                                           F.min("first").alias("near_first")))
    if classes:
        members = connected_components(met.select(F.col("line_id").alias("a"), F.col("least").alias("b")))
        around = around.join(members, around.a == members.node, "left").drop("node")
    else:
        around = around.withColumn("component", F.lit(None).cast("bigint"))
    folder = scratch_path(spark, "repeated-lines")
    (facts.join(around, facts.line_id == around.a, "left")
     .withColumn("often", F.col("copies") + F.coalesce("near_copies", F.lit(0)) > copies)
     .where("often OR links > 0 OR first_doc < last_doc" if classes else "often OR links > 0")
     .select("line_id", F.coalesce("links", F.lit(0)).alias("links"), "often", F.coalesce("component", "line_id").alias("class_id"),
             # Only the line that came first keeps an occurrence, in its first document.
             F.when(F.col("near_first").isNull() | (F.struct("first_doc", "line_id") == F.col("near_first")), F.col("first_doc")).alias("kept_in"))
     .write.parquet(folder))
    marked = spark.read.parquet(folder)
    # Shared lines grow with the documents.  Dealing by document after the join lets Spark split a very common line.
    found = (lines.select("doc_id", "at", F.xxhash64("line").alias("line_id")).join(marked if classes else broadcast_if_small(marked), "line_id")
             .repartition("doc_id").groupBy("doc_id", "line_id")
             .agg(*(F.first(c).alias(c) for c in ("links", "often", "kept_in", "class_id")), F.array_sort(F.collect_list("at")).alias("at"))
             .select("doc_id", "links", F.transform("at", lambda i: F.struct(i.alias("at"), F.col("class_id").alias("class_id"))).alias("classes"),
                     F.when(~F.col("often"), F.array().cast("array<int>"))
                     .when(F.col("kept_in") == F.col("doc_id"), F.slice("at", 2, F.size("at"))).otherwise(F.col("at")).alias("at"))
             .groupBy("doc_id").agg(F.sum("links").alias("n_links"), F.array_sort(F.flatten(F.collect_list("at"))).alias("removed"),
                                    F.array_sort(F.flatten(F.collect_list("classes"))).alias("classes")))
    counts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)).alias("n")) \
        .groupBy("doc_id").agg(F.max("n").alias("n_lines"))
    out = counts.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.coalesce("classes", F.array().cast("array<struct<at:int,class_id:bigint>>")).alias("classes"))
    return out if classes else out.drop("classes")


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, copies: int = COPIES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines; those of which nothing is left go, others keep all columns.

    Documents that had no text to begin with stay as they are.
    """
    removed = (repeated_lines(docs, edits, copies, id_col, text_col, classes=False).where(F.size("removed") > 0)
               .select(F.col("doc_id").alias("_line_doc"), F.col("removed").alias("_line_gone")))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_line_gone", i)), "\n")
    joined = docs.join(removed, F.col(id_col) == F.col("_line_doc"), "left")
    cleaned = F.when(F.col("_line_gone").isNull(), F.col(text_col)).otherwise(kept)
    return (joined.withColumn(text_col, cleaned).where(F.col("_line_gone").isNull() | (F.trim(text_col) != "")).drop("_line_doc", "_line_gone"))
