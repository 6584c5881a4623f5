import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8))) for _ in range(n))
    notice = "All rights reserved by the made-up publisher"
    texts = {i: text(60) for i in range(1, 21)}
    texts |= {i: f"{texts[i]}\n{notice}" for i in range(1, 11)}
    item = text(30)
    texts |= {30: texts[12], 31: f"{text(20)} {item} {text(20)}", 32: None, 33: "", 34: "12 34 !", 35: notice}
    docs = documents(spark, texts).withColumn("lang", F.lit("xx")).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
    kept = {r.doc_id: r for r in kept.collect()}
    # The copy, the benchmark passage, texts without letters and the lone repeated notice are gone.
    assert kept.keys() == set(range(1, 21))
    assert sum(notice in r.text for r in kept.values()) == 1 and all(r.n_chars == len(r.text) for r in kept.values())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == kept.keys()
    for doc in kept:
        own = sorted((r.start, r.length, r.doc_tokens) for r in pieces if r.doc_id == doc)
        assert sum(n for _, n, _ in own) == own[0][2]
