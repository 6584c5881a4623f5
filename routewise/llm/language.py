"""Language identification by cross-parsing against labelled text.

A suffix automaton of each language's sample knows every substring of it.  A text is
parsed into the longest phrases that occur in the sample; the language that needs the
fewest phrases, each weighted by the bits that name a place in its sample, wins.
A symbol that the sample lacks costs as much as a phrase of the largest sample, so a
language of which little is known does not win by its short sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 200
SAMPLE_CHARS = 200
LANE = 512
LANES_PER_CALL = 1 << 13
TEXTS_PER_CALL = 1024
UNKNOWN = "und"
# Lower-case UTF-8 bytes, ASCII characters other than letters read as spaces.
ASCII = np.arange(256, dtype="u1")
ASCII[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]


def _symbols(text: str) -> np.ndarray:
    return ASCII[np.frombuffer(text.lower().encode(), "u1")]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``; state 0 starts."""
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state, at = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return following


class CrossParser:
    """Counts the phrases that many texts need under one language's sample."""

    def __init__(self, sample: str):
        text = _symbols(sample)
        seen = np.unique(text)
        # Symbols of the sample get codes of their own; then one for all others and one for padding.
        self.code = np.full(256, len(seen), "i4")
        self.code[seen] = np.arange(len(seen))
        self.width = len(seen) + 2
        states = suffix_automaton(self.code[text].tolist())
        # An entry holds twice the next row's offset, plus 1 where a phrase ends and the next one starts with the symbol.
        start = np.ones(self.width, "i4")
        start[list(states[0])] = [2 * self.width * s for s in states[0].values()]
        start[-1] = 0
        table = np.tile(start | 1, (len(states), 1))
        table[:, -1] = 0
        for row, own in zip(table, states):
            row[list(own)] = [2 * self.width * s for s in own.values()]
        self.table, self.bits = table.ravel(), np.log2(max(2, len(text)))

    def phrases(self, lanes: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Phrases ended in each row of ``lanes``, whose first ``filled`` symbols count."""
        steps = self.code[lanes.T]
        steps[np.arange(lanes.shape[1])[:, None] >= filled] = self.width - 1
        state, ended = np.zeros(len(lanes), "i4"), np.zeros(len(lanes), "i4")
        for symbols in steps:
            entry = self.table.take(state + symbols)
            ended += entry & 1
            state = entry >> 1
        return ended


@lru_cache(maxsize=2)
def _parsers(samples: tuple[tuple[str, str], ...]) -> list[CrossParser]:
    return [CrossParser(text) for _, text in samples]


def description_bits(texts: list[str], samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Bits that each text (row) needs under each language (column)."""
    parts = [_symbols(t) for t in texts]
    lanes = np.array([-(-len(p) // LANE) for p in parts])
    owner = np.repeat(np.arange(len(parts)), lanes)
    grid = np.zeros((len(owner), LANE), "u1")
    flat, first = grid.ravel(), np.cumsum(lanes) - lanes
    filled = np.full(len(owner), LANE)
    for p, at, n in zip(parts, first.tolist(), lanes.tolist()):
        flat[at * LANE:at * LANE + len(p)] = p
        if n:
            filled[at + n - 1] = len(p) - (n - 1) * LANE
    bits = np.zeros((len(parts), len(samples)))
    parsers = _parsers(samples)
    symbols, most = np.array([np.bincount(p, minlength=256) for p in parts]), max(p.bits for p in parsers)
    for column, parser in enumerate(parsers):
        for i in range(0, len(owner), LANES_PER_CALL):
            part = slice(i, i + LANES_PER_CALL)
            bits[:, column] += np.bincount(owner[part], parser.phrases(grid[part], filled[part]), len(parts))
        unseen = symbols @ (parser.code == parser.width - 2)
        bits[:, column] = (bits[:, column] + 1) * parser.bits + unseen * (most - parser.bits)
    return bits


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """(language, sample) pairs from labelled documents.

    A sample joins the first SAMPLE_CHARS characters of at most SAMPLE_DOCS documents
    per language, those with the least hash of their id: a bounded set that more
    documents do not enlarge.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"))
    rows = (labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= SAMPLE_DOCS).orderBy("lang", "rank").collect())
    samples: dict[str, list[str]] = {}
    for r in rows:
        samples.setdefault(r.lang, []).append(r.text)
    return tuple((lang, "\n".join(texts)) for lang, texts in samples.items())


def predict_languages(texts: list[str | None], samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; see ``identify_languages``."""
    names = np.array([lang for lang, _ in samples], dtype=object)
    lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    known = [k for k, t in enumerate(texts) if t and any(map(str.isalpha, t))] if samples else []
    if known:
        bits = description_bits([texts[k] for k in known], samples)
        lang[known] = names[bits.argmin(axis=1)]
        score[known] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
    return lang, score


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred and score.

    The score is the winner's share when every language is as likely as its
    description is short.  Texts that are null or have no letter are ``und`` with
    score 0, as is everything if there are no samples; ties go to the first language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(i, TEXTS_PER_CALL)
                lang, score = predict_languages(part["text"].to_pylist(), samples)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))


def keep_identified(docs: DataFrame, samples: tuple[tuple[str, str], ...], least_score: float = 0, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text is in one of the languages by at least this score.

    A low score means that several known languages fit about equally well, as in very
    short texts, so by default it drops nothing.  Without samples, every text that has
    a letter stays.
    """
    if not samples:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(i, TEXTS_PER_CALL)
                lang, score = predict_languages(part[text_col].to_pylist(), samples)
                yield part.filter(pa.array((lang != UNKNOWN) & (score >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the samples: a quarter of all, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
