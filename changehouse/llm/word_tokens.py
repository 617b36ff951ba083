"""Token ids of whole texts for a vocabulary of lower-cased words with word ends.

Such a tokenizer never merges across the pieces into which it cuts a text: words, single
digits and runs of other signs.  So a text's ids are those of its pieces, one after the
other.  Pieces repeat a lot; each task remembers the ids of those it has met, up to a fixed
number of bytes.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from changehouse.llm.memory import give_back

_REMEMBERED_BYTES = 80_000_000
# What a remembered piece takes besides its text: two objects and their place in the table.
_OVERHEAD = 220
# Characters that are cut into pieces before their ids are looked up.
_AT_ONCE = 500_000

# Up to here every letter is one code point in any normal form.  Texts with other signs are
# left to the tokenizer itself.
_PLAIN_END = 0x180
_OTHER = re.compile(f"[^\\0-{chr(_PLAIN_END - 1)}]")


def _signs(kind: str) -> str:
    """All signs below ``_PLAIN_END`` whose category starts with ``kind``, for use in a pattern."""
    return "".join(re.escape(c) for c in map(chr, range(_PLAIN_END)) if unicodedata.category(c).startswith(kind))


# Where the tokenizer cuts a lower-cased text; white space belongs to no piece.  A capital I
# with a dot becomes two signs, of which the second is no letter.
_SPACE = "\t-\r \x85\xa0"
_PIECES = re.compile(f"[{_signs('L')}]+|'(?:s|t|re|ve|m|ll|d)|[{_signs('N')}]|[^{_SPACE}{_signs('L')}{_signs('N')}]+")


class _PieceIds:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Pieces need neither normalising nor cutting, and a token that closes a word shows
        # where the next one starts.
        plain = json.loads(definition)
        plain["normalizer"] = None
        level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        plain["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, level]}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        self.plain.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        suffix = plain["model"]["end_of_word_suffix"]
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, a few texts at a time."""
        waiting: list[list[str] | str] = []
        size = 0
        for text in texts:
            text = text or ""
            waiting.append(text if _OTHER.search(text) else _PIECES.findall(text.lower()))
            size += len(text)
            if size > _AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, cut: list[list[str] | str]) -> Iterator[bytes]:
        if self.size > _REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        fresh = list(set().union(*[c for c in cut if isinstance(c, list)]).difference(self.known))
        for start in range(0, len(fresh), 5_000):
            self._learn(fresh[start : start + 5_000])
        for pieces in cut:
            if isinstance(pieces, list):
                yield b"".join(map(self.known.__getitem__, pieces))
            else:
                found = self.tokenizer.encode_batch_fast([pieces], add_special_tokens=False)
                yield np.array(found[0].ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        ids = np.array(self.plain.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.closing[ids]) + 1) * 4).tolist()
        packed = ids.tobytes()
        self.known.update(zip(pieces, (packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)), strict=True))
        self.size += len(packed) + sum(map(len, pieces)) + _OVERHEAD * len(pieces)


class WordTokens:
    """Column function for one tokenizer definition (the JSON file's path)."""

    def __init__(self, spark: SparkSession, path: str):
        if "://" not in path:
            path = f"file://{path}"
        definition = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
        shared = spark.sparkContext.broadcast(definition)

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _PieceIds(shared.value)
            for texts in batches:
                yield pd.Series(list(encoder.encode(texts)), dtype=object)
            del encoder
            give_back()

        self._encode = encode

    def encode(self, text: Column | str) -> Column:
        """Packed ids, little-endian unsigned 32-bit; a null text has none."""
        return self._encode(text)
