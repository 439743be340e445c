"""Remove passages that repeat earlier text, by hashing their lines.

Lines are cut further at the ends of sentences, so that a passage is found
even where it was pasted into a line.  Units are normalised (case and white
space), and their digests are grouped over all documents.  The earliest
occurrence of a unit, by document id and place, stays.  Later occurrences
count as repeated, and repeated units that follow each other form a passage.
Passages of fewer than ``least_words`` words are left alone, so common short
lines stay where they are.

A unit may occur in most documents.  Each document marks its own repetitions,
the first document with a unit is found by a partial aggregate, and occurrences are joined to it, which adaptive execution
splits where a digest is frequent.

Null and empty texts have no units.  Rows without an id are ignored.  Rows
that repeat an id are one document.  Offsets count characters of the original
text from 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tidemirror.session import new_run_dir

UNIT = re.compile(r"[^\n.!?]+[.!?]*|[.!?]+")
WORDS = re.compile(r"\w+")


def text_units(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Digest, start, length and number of words of each unit that has words."""
    for found in UNIT.finditer(text):
        words = WORDS.findall(found[0].lower())
        if words:
            start = found.start() + len(found[0]) - len(found[0].lstrip())
            digest = xxhash.xxh3_64_intdigest(" ".join(words))
            yield digest - (1 << 63), start, len(found[0].strip()), len(words)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["digest", "id", "unit", "start", "length", "words", "again"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
    for batch in batches:
        rows: list[tuple] = []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            seen: set[int] = set()
            for i, (digest, *place) in enumerate(text_units(text)):
                rows.append((digest, key, i, *place, digest in seen))
                seen.add(digest)
            if len(rows) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_words: int = 25) -> DataFrame:
    """The passages to remove: one row per span of a document that repeats earlier text.

    Columns: the id, ``start``, ``length``, ``words``, and ``first_id`` with
    the smallest id of the documents that keep a part of the passage, which may
    be the document itself.
    """
    texts = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    units = texts.mapInArrow(_units, "digest long, id long, unit int, start int, length int, words int, "
                                     "again boolean")
    firsts = (units.groupBy("digest")
              .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.max("again").alias("again"))
              .where("again OR first_id < last_id").select("digest", "first_id"))
    # Written first, so that the join below sees two plain sides and can split a frequent digest.
    shared = new_run_dir(docs.sparkSession, "repeated-units")
    firsts.write.parquet(shared)
    firsts = docs.sparkSession.read.parquet(shared)
    repeated = units.join(firsts, "digest").where("again OR id > first_id")
    place = Window.partitionBy("id").orderBy("unit")
    return (repeated.withColumn("run", F.col("unit") - F.dense_rank().over(place))
            .groupBy("id", "run")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"),
                 F.sum("words").alias("words"), F.min("first_id").alias("first_id"))
            .where(F.col("words") >= least_words)
            .select(F.col("id").alias(id_col), "start", (F.col("end") - F.col("start")).alias("length"),
                    F.col("words").cast("int").alias("words"), "first_id"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents with the given spans cut out of their texts; other columns stay."""
    spans = passages.groupBy(F.col(id_col).alias("_id")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_spans"))
    text = F.col(text_col)
    cut = F.aggregate("_spans", F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")), lambda done, span: F.struct(
        F.concat(done["kept"], F.substring(text, done["at"] + 1, span["start"] - done["at"])).alias("kept"),
        (span["start"] + span["length"]).alias("at")), lambda done: F.concat(
            done["kept"], F.substring(text, done["at"] + 1, F.char_length(text))))
    joined = docs.join(spans, docs[id_col] == spans["_id"], "left")
    return joined.select(*[F.when(F.col("_spans").isNull(), text).otherwise(cut).alias(c) if c == text_col else docs[c]
                           for c in docs.columns])
