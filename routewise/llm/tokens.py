"""Encode whole texts with a public tokenizer, each distinct word once per worker.

The vocabulary file lower-cases a text, splits it into letter runs, digits and
symbol runs, never across a space, and encodes each on its own.  So the ids of a
text are those of its space-separated pieces, each distinct piece of a batch is
looked at once, and only words new to the worker reach the byte-pair model.
Pieces with characters beyond Latin-1 pass through the tokenizer as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# About 20 MB; workers keep their encoder between tasks.
CACHED_WORDS = 50_000

# The split of word_bpe_49k.json, for lower-case Latin-1 text.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿªµº]+|[0-9²³¹¼-¾]|[^\sa-zß-öø-ÿªµº0-9²³¹¼-¾]+")
# Characters beyond Latin-1, separators that only Python takes for white space, the start of a special token.
UNUSUAL = re.compile(r"[^\x00-\x1b\x20-\xff]|<\|")


class TextEncoder:
    """Token ids of texts, end id included, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(256)}
        self.words: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            known = word if word.isascii() and word.isprintable() else word.translate(self.as_bytes)
            ids = self.words[word] = [t.id for t in self.model.tokenize(known)]
        return ids

    def _piece(self, piece: str) -> list[int]:
        ids = self.words.get(piece)
        if ids is None:
            if piece.isascii() and piece.isalpha():
                ids = self._word(piece.lower())
            elif UNUSUAL.search(piece):
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            else:
                ids = [i for w in WORD.findall(piece.lower()) for i in self._word(w)]
            self.words[piece] = ids
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Ids of each text and the end id; cached words are forgotten once they are too many."""
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        pieces = pc.split_pattern(texts, " ")
        coded = pieces.flatten().dictionary_encode()
        ids = [self._piece(p) for p in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, ids), "i8", len(ids))
        flat = np.fromiter(chain.from_iterable(ids), "<u4", int(sizes.sum()))
        codes = coded.indices.to_numpy()
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), flat)
        tokens = lists.take(coded.indices).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        last = np.array([end_id], "<u4").tobytes()
        return [tokens[a:b].tobytes() + last for a, b in zip(ends.tolist(), ends[1:].tolist())]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
