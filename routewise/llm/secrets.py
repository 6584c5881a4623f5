"""Find secrets in every historical version of a corpus, scanning each distinct blob once.

A version's text is addressed by its SHA-256.  The ledger, a Parquet folder, keeps
what each rule version found in each blob, clean blobs included, so a later run
scans only blob and rule-version pairs it has not seen.  Findings are joined back
to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; ``base`` rules are always reported."""
    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1
    base: bool = True


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    # Shorter runs would fail the length test, so they need not match at all.
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
    Rule("key_block", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, base=False),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1, base=False),
)

SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob binary, found array<struct<kind:string,version:int,spans:{SPANS}>>"


def match_spans(text: Column, rule: Rule) -> Column:
    """Code-point spans, end exclusive, of the rule's leftmost non-overlapping matches.

    The text between two matches and the matches themselves alternate, so their
    lengths give every position without searching again.
    """
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        keep = F.coalesce(F.length(x["part"]), F.lit(0)) >= rule.least
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(hits, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What has been scanned so far; no rows before the first scan."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> None:
    """Scan the blobs of ``versions`` for the rule versions the ledger lacks and add the outcome to it."""
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = (versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    seen = (read_ledger(spark, ledger).select("blob", F.explode("found").alias("f"))
            .groupBy("blob").agg(F.collect_set(F.concat_ws("/", "f.kind", "f.version")).alias("seen")))
    known = F.coalesce(F.col("seen"), F.array().cast("array<string>"))
    todo = [F.when(~F.array_contains(known, f"{r.kind}/{r.version}"),
                   F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                            match_spans(F.col("text"), r).alias("spans"))) for r in rules]
    (blobs.join(seen, "blob", "left").select("blob", F.array_compact(F.array(*todo)).alias("found"))
     .where(F.size("found") > 0).write.mode("append").parquet(ledger))


def scan_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets of every path: one row per input row with ``spans`` ordered by start, then rule order.

    Each span has its kind, start and end in code points.  A null text counts as
    empty; a path without findings has an empty list; equal texts, whatever their
    paths, are scanned once.  An empty table gives no rows.
    """
    scan_new_blobs(versions, ledger, rules, text_col)
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(i).alias("rank"))
                        for i, r in enumerate(rules)])
    wanted = F.flatten(F.transform(current, lambda r: F.flatten(F.transform(
        F.filter("found", lambda f: (f["kind"] == r["kind"]) & (f["version"] == r["version"])),
        lambda f: F.transform(f["spans"], lambda s: F.struct(s["start"].alias("start"), r["rank"].alias("rank"), s["end"].alias("end"),
                                                             r["kind"].alias("kind")))))))
    # Rule versions scanned in different runs lie in several rows of a blob; blobs without findings need no join partner.
    found = (read_ledger(versions.sparkSession, ledger).select("blob", F.explode(wanted).alias("s"))
             .groupBy("blob").agg(F.array_sort(F.collect_set("s")).alias("spans")))
    blob = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return (versions.select(F.col(path_col).alias("doc_id"), blob.alias("blob")).join(found, "blob", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")).alias("spans")))
