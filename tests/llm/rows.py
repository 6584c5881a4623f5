"""Small document tables for the corpus tests."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, code string, a int"


def documents(spark, texts: dict[int, str | None]):
    """A table with the documents' columns and some whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", None, 1) for i, t in texts.items()], SCHEMA).repartition(3)


# Null, empty, blank, tied, repeated and very long texts, and characters beyond Latin-1.
ODD = {7: None, 3: "", 9: " \n\t ", 4: "same words here", 1: "same words here", 12: "x" * 30_000, 5: "Größe Ünï 12 don't\x01",
       6: "中文 字符 – “quoted” İı ΣΑΣ", 2: "word " * 5_000, 20: "a", 30: "<|endoftext|> end"}
