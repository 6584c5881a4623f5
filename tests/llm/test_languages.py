import random

import pytest

from routewise.llm import language
from tests.llm.rows import ODD, documents

SYLLABLES = {"north": "ska ter vik lund hei dal", "south": "oro ami elo ista una ce", "east": "шта ков ени про сть ова"}


def made_up(lang: str, words: int, seed: int) -> str:
    """Text of an invented language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 3))) for _ in range(words))


def test_automaton_counts_longest_phrases():
    sample = made_up("north", 60, 1)
    known = bytes(language._symbols(sample))
    texts = [made_up(lang, 20, seed) for seed, lang in enumerate(SYLLABLES)] + [sample[:300], "q", "skå ter"]
    bits = language.description_bits(texts, (("north", sample),))[:, 0]
    for text, got in zip(texts, bits):
        phrase, count = b"", 1
        for symbol in bytes(language._symbols(text)):
            phrase += bytes([symbol])
            if phrase not in known:
                count += 1
                phrase = phrase[-1:] if phrase[-1:] in known else b""
        assert got == pytest.approx(count * language.CrossParser(sample).bits)


def test_unseen_documents_are_told_apart(spark):
    langs = list(SYLLABLES)
    rows = [(i, made_up(langs[i % 3], 25, i), langs[i % 3] if i < 60 else None) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    samples = language.learn_languages(docs)
    got = language.identify_languages(docs.where("doc_id >= 60").drop("lang"), samples).collect()
    assert len(got) == 90 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == langs[r.doc_id % 3] for r in got) >= 88


def test_odd_texts_and_missing_samples(spark):
    docs = documents(spark, ODD)
    samples = (("north", made_up("north", 60, 1)), ("south", made_up("south", 60, 1)))
    got = {r.doc_id: r for r in language.identify_languages(docs, samples).collect()}
    assert got.keys() == ODD.keys()
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {7, 3, 9} and got[7].score == 0
    assert (got[4].lang_pred, got[4].score) == (got[1].lang_pred, got[1].score)
    kept = language.keep_identified(docs, samples, least_score=0)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ODD.keys() - {7, 3, 9}
    assert language.learn_languages(docs) == ()
    assert {r.lang_pred for r in language.identify_languages(docs, ()).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), samples).count() == 0


def test_texts_stay_when_nothing_is_learned_or_languages_tie(spark):
    docs = documents(spark, {1: "De.", 2: "a text without any label", 3: "12 !", 4: None})
    sample = made_up("north", 60, 1)
    for samples in (), (("one", sample), ("two", sample), ("three", sample)):
        assert {r.doc_id for r in language.keep_identified(docs, samples).collect()} == {1, 2}


def test_a_tiny_sample_wins_only_its_own_text():
    samples = tuple((lang, made_up(lang, 2_000, 1)) for lang in SYLLABLES)
    texts = [made_up(lang, 20, seed) for lang in SYLLABLES for seed in range(2, 12)]
    for tiny in ("ok", "hello", "ska"):
        got, _ = language.predict_languages(texts, (*samples, ("tiny", tiny)))
        assert list(got) == [lang for lang in SYLLABLES for _ in range(10)]
    # A language known from a few words is still told from the large ones.
    few = (("north", made_up("north", 30, 1)), *samples[1:])
    assert list(language.predict_languages(texts, few)[0]) == [lang for lang in SYLLABLES for _ in range(10)]
