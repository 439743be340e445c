"""Language identification by words, backing off to character n-grams.

Every language has relative frequencies of its words and of the n-grams of
its words.  A known word scores a language by the negative logarithm of its
frequency there.  A word that no language knows is scored by its longest
n-grams that any language knows, down to single characters.  Missing words and
n-grams cost a fixed penalty.  The language with the lowest mean over all
words of a text is predicted.

The model is fitted on a bounded sample of labelled documents: at most
``sample_per_language`` of each language, those with the smallest hash of
their id.  It keeps the ``keep`` most frequent entries of each kind and
language, so its size is bounded too.

Texts that are null or have no letter get ``und`` and a score of 0, and so
does every text if there are no labelled documents.  All other texts get a
language; where no part of any word is known, it is the one with the most
words in the sample.  Ties go to the language that comes first in the
alphabet.  Texts are read whole.  Added columns replace those of their name.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
LONGEST = 6
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def word_grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with a space at either end."""
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Costs per language of words (``tables[0]``) and n-grams (``tables[n]``)."""

    def __init__(self, languages: list[str], counts: dict[int, dict[str, dict[str, int]]]):
        """``counts[kind][entry][language]`` with kind 0 for words, n for n-grams."""
        self.languages = sorted(languages)
        self.tables: list[dict[str, tuple[float, ...]]] = []
        words = Counter({x: sum(found.get(x, 0) for found in counts.get(0, {}).values()) for x in self.languages})
        self.usual = words.most_common(1)[0][0] if words else UNKNOWN
        for kind in range(LONGEST + 1):
            entries = counts.get(kind, {})
            totals = {language: 1 + sum(found.get(language, 0) for found in entries.values())
                      for language in self.languages}
            # A missing entry costs more than any that was seen.
            missing = math.log(max(totals.values(), default=1)) + 1
            self.tables.append({
                entry: tuple(math.log(totals[x] / found[x]) if x in found else missing for x in self.languages)
                for entry, found in entries.items()})

    def cost(self, word: str) -> tuple[float, ...] | None:
        """Cost of a word per language; None if no part of it is known."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in range(min(LONGEST, len(word) + 2), 0, -1):
            table = self.tables[n]
            found = [table[g] for g in word_grams(word, n) if g in table]
            if found:
                return tuple([sum(x) / len(found) for x in zip(*found, strict=True)])
        return None


class Predictor:
    """Applies a model to texts and remembers the costs of recent words."""

    def __init__(self, model: LanguageModel, remembered: int = 200_000):
        self.model, self.remembered = model, remembered
        self.rows = _Rows(model)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the score of one whole text."""
        words = WORD.findall((text or "").lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self.rows) > self.remembered:
            self.rows = _Rows(self.model)
        places = np.array([self.rows[w] for w in words])
        places = places[places >= 0]
        if not len(places):
            return self.model.usual, 1 / len(self.model.languages)
        mean = self.rows.costs[places].mean(axis=0)
        best = int(mean.argmin())
        return self.model.languages[best], float(1 / np.exp(mean[best] - mean).sum())


class _Rows(dict):
    """Word to its row in a table of costs; -1 for words of which no part is known."""

    def __init__(self, model: LanguageModel):
        self.model, self.used = model, 0
        self.costs = np.zeros((4096, len(model.languages)))

    def __missing__(self, word: str) -> int:
        cost = self.model.cost(word)
        if cost is None:
            self[word] = -1
            return -1
        if self.used == len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        self.costs[self.used] = cost
        self[word] = self.used
        self.used += 1
        return self.used - 1


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       language_col: str = "lang", sample_per_language: int = 400,
                       keep: int = 10_000) -> LanguageModel:
    """Count words and n-grams of the sampled documents with Spark."""
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"),
                           labelled[language_col].alias("language"))
    rows = rows.where("language IS NOT NULL AND text IS NOT NULL").withColumn("draw", F.xxhash64("id"))
    # Rank ids first, so that only the sampled texts are moved.  A language is ranked in parts,
    # whose best are ranked again, as most documents may have the same language.
    chosen = rows.select("language", "draw", "id", F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(64))
                         .alias("part"))
    for group in (["language", "part"], ["language"]):
        ranked = Window.partitionBy(*group).orderBy("draw", "id")
        chosen = chosen.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= sample_per_language)
    chosen = chosen.select("id", "language")
    sample = rows.select("id", "text", "language").join(F.broadcast(chosen), ["id", "language"], "left_semi")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist(),
                                      strict=True):
                words.setdefault(language, Counter()).update(WORD.findall(text.lower()))
            counts: Counter = Counter()
            for language, found in words.items():
                for word, times in found.items():
                    counts[language, 0, word] += times
                    for n in range(1, LONGEST + 1):
                        for gram in word_grams(word, n):
                            counts[language, n, gram] += times
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
                 pa.array([k[2] for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
                ["language", "kind", "entry", "times"])

    counted = (sample.mapInArrow(entries, "language string, kind int, entry string, times long")
               .groupBy("language", "kind", "entry").agg(F.sum("times").alias("times")))
    frequent = Window.partitionBy("language", "kind").orderBy(F.desc("times"), "entry")
    kept = counted.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= keep)
    counts: dict[int, dict[str, dict[str, int]]] = {}
    languages = set()
    for language, kind, entry, times in kept.select("language", "kind", "entry", "times").toLocalIterator():
        counts.setdefault(kind, {}).setdefault(entry, {})[language] = times
        languages.add(language)
    return LanguageModel(sorted(languages), counts)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      language_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and a score from 0 to 1.

    The score is the best language's share when costs are read as logarithms
    of probabilities per word.  Columns of the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Costs of words are remembered for one task, so that idle workers hold none.
        predictor = Predictor(shared.value)
        for texts in batches:
            yield pd.DataFrame([predictor.predict(t) for t in texts], columns=["language", "score"])

    kept = [docs[c] for c in docs.columns if c not in (language_out, score_out)]
    rows = docs.select(F.struct(*kept).alias("row"), predict(docs[text_col]).alias("predicted"))
    return rows.select("row.*", F.col("predicted.language").alias(language_out), F.col("predicted.score").alias(score_out))


def held_out(id_column: Column) -> Column:
    """True for the third of all ids that the model must not learn from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 3 == 1


def drop_unidentified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                      least_score: float = 0.0) -> DataFrame:
    """The documents with a recognised language; those without one go.

    Only texts without any letter have none.  Callers who want to drop
    uncertain ones as well can ask for a ``least_score``.
    The model learns from the documents' own labels.  Where there are none,
    nothing is dropped.
    """
    model = fit_language_model(docs, id_col, text_col, language_col)
    if not model.languages:
        return docs
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
    return (predict_languages(rows, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
