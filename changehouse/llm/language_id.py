"""Language identification by known words, backing off to character n-grams.

``fit_languages`` counts words per language over labelled texts with Spark and keeps
a bounded model.  ``identify_language`` scores each whole text: a known word adds its
log frequency in every language; an unseen word falls back to the longest character
n-grams the model knows, then to shorter ones.

Defined results: a null text, a text without letters, or a model without languages
gives ``und`` with score 0.  Languages that score alike resolve to the smallest code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changehouse.llm.memory import give_back

UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
_SPREAD = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and padded character n-grams.

    Each array row is centred on its mean over the languages, so words and n-grams of
    any order weigh in on one scale.
    """

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    longest: int


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 20_000,
    max_words: int = 100_000,
    max_grams: int = 100_000,
    longest: int = 5,
) -> LanguageModel:
    """Learn from about ``max_documents`` labelled texts, chosen by a hash of the text.

    Rows with a null text or label teach nothing.  The model keeps the most frequent
    words and n-grams, so its size does not grow with the input.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    total = rows.count()
    if total > max_documents:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(_SPREAD)) < int(_SPREAD * max_documents / total))
    counts = (
        rows.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("term"))
        .groupBy("term", "lang")
        .count()
        .persist()
    )
    try:
        languages = tuple(sorted(r.lang for r in counts.select("lang").distinct().collect()))
        if not languages:
            return LanguageModel((), {}, {}, longest)
        padded = F.concat(F.lit("<"), F.col("term"), F.lit(">"))
        grams = counts.select("lang", "count", padded.alias("term")).select(
            "lang",
            "count",
            F.explode(
                F.expr(
                    f"flatten(transform(sequence(1, least(length(term), {longest})), "
                    "n -> transform(sequence(1, length(term) - n + 1), i -> substring(term, i, n))))"
                )
            ).alias("term"),
        )
        return LanguageModel(
            languages,
            _log_frequencies(counts, languages, max_words),
            _log_frequencies(grams.groupBy("term", "lang").agg(F.sum("count").alias("count")), languages, max_grams),
            longest,
        )
    finally:
        counts.unpersist()


def _log_frequencies(counts: DataFrame, languages: tuple[str, ...], keep: int) -> dict[str, tuple[float, ...]]:
    """The ``keep`` most frequent terms with smoothed, centred log frequencies per language."""
    wide = counts.groupBy("term").agg(
        *[F.sum(F.when(F.col("lang") == code, F.col("count")).otherwise(0)).alias(f"n{i}") for i, code in enumerate(languages)],
        F.sum("count").alias("n"),
    )
    top = wide.where("n > 1").orderBy(F.desc("n"), "term").limit(keep).toPandas()
    if top.empty:
        return {}
    seen = top[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64)
    logs = np.log((seen + 0.1) / (seen.sum(axis=0) + 0.1 * len(seen)))
    logs -= logs.mean(axis=1, keepdims=True)
    return dict(zip(top["term"], map(tuple, logs.tolist()), strict=True))


class _Scorer:
    """Scores texts in one task; remembers the vectors of words it has met, up to a fixed number."""

    ROOM = 400_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.vectors = np.zeros((self.ROOM, len(model.languages)), np.float32)
        self._start()

    def _start(self) -> None:
        self.rows = {w: i for i, w in enumerate(self.model.words)}
        if self.rows:
            self.vectors[: len(self.rows)] = list(self.model.words.values())

    def _learn(self, word: str) -> int:
        """The row of a word met for the first time: its longest known n-grams decide."""
        if len(self.rows) >= self.ROOM:
            self._start()
        vector = np.zeros(len(self.model.languages))
        padded = f"<{word}>"
        for n in range(min(self.model.longest, len(padded)), 0, -1):
            known = [g for i in range(len(padded) - n + 1) if (g := self.model.grams.get(padded[i : i + n]))]
            if known:
                vector = np.mean(known, axis=0)
                break
        row = self.rows[word] = len(self.rows)
        self.vectors[row] = vector
        return row

    def score(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not self.model.languages or not words:
            return UNDETERMINED, 0.0
        total, any_letter = np.zeros(len(self.model.languages)), False
        for start in range(0, len(words), 100_000):
            part = words[start : start + 100_000]
            fresh = {w for w in part if w not in self.rows}
            if len(self.rows) + len(fresh) > self.ROOM:
                self._start()
                fresh = {w for w in part if w not in self.rows}
            # Number signs such as a raised two are word characters but not letters.
            letters = [w for w in part if w not in fresh or any(map(str.isalpha, w))] if fresh else part
            for w in fresh.intersection(letters):
                self._learn(w)
            if letters:
                any_letter = True
                total += self.vectors[[self.rows[w] for w in letters]].sum(axis=0, dtype=np.float64)
        if not any_letter:
            return UNDETERMINED, 0.0
        odds = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.model.languages[best], float(odds[best] / odds.sum())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's posterior, 0 to 1) to every row.

    Columns of those names in the input are replaced.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.score(t) for t in texts], columns=["lang_pred", "score"])
        del scorer
        give_back()

    # A filter on the result would otherwise be moved below it and score every text again.
    once = predict.asNondeterministic()
    found = docs.drop("lang_pred", "score").withColumn("_found", once(F.col(text)))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.lang_pred", "_found.score")
