"""Exact duplicate documents, found by sorting their content.

Two texts are equal when they are the same after white space is deleted.
Sampled splitters deal the normalised texts to ranges, an external sort
brings equal texts together, and a window compares each text in full with
its neighbours.  Nothing depends on a digest being free of collisions within
a range.

A text may have millions of copies.  One pass of counts finds the texts that
would fill more than a range's fair share (there can be no more such texts
than ranges), and their copies are sorted in shards, each with a first row of
its own.  The shards' first rows are then compared once more.

Nulls count as empty texts, and empty texts are equal to each other.  Rows
without an id rank after rows with one.  A repeated id makes no difference:
exactly one row of each group stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _sorted_runs(docs: DataFrame) -> DataFrame:
    """Add the runs of equal ``content`` to rows with ``id`` and ``text``.

    A run is one text, or one shard of a very frequent text.  ``place`` is
    the row's place in its run, ``run_first`` and ``run_size`` describe the
    run, and ``shard`` is null for all but the very frequent texts.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.withColumn("content_hash", F.xxhash64(normalised(F.col("text"))))
            .withColumn("head", F.substring(normalised(F.col("text")), 1, 16)))
    share = docs.count() / ranges
    frequent = (rows.groupBy("content_hash").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > share).select("content_hash", F.lit(True).alias("frequent")))
    # At most one text per range exceeds the share, so this side is bounded.
    dealt = (rows.join(F.broadcast(frequent), "content_hash", "left")
             .withColumn("shard", F.when(F.col("frequent"), F.pmod(F.xxhash64("id", F.lit(7)), F.lit(ranges))))
             .drop("frequent")
             .repartitionByRange("head", "content_hash", "shard")
             .withColumn("content", normalised(F.col("text")))
             .withColumn("length", F.char_length(F.coalesce("text", F.lit("")))))
    run = Window.partitionBy("head", "content_hash", "shard", "content").orderBy(
        F.desc("length"), F.asc_nulls_last("id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (dealt.withColumn("place", F.row_number().over(run))
            .withColumn("run_first", F.first("id").over(whole))
            .withColumn("run_longest", F.first("length").over(whole))
            .withColumn("run_size", F.count(F.lit(1)).over(whole))
            .drop("content_hash"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    The longest original text stays, and of these the one with the smallest
    id.  Columns: the id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text) and ``n_chars``.
    """
    rows = _sorted_runs(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")))
    runs = rows.select("id", "length", "shard", "place", "run_first", "run_longest", "run_size",
                       F.sha2("content", 256).alias("text_sha256")).checkpoint()
    # One row per very frequent text: no more of them than ranges.
    stitched = (runs.where(F.col("shard").isNotNull() & (F.col("place") == 1))
                .groupBy("text_sha256")
                .agg(F.min(F.struct((-F.col("run_longest")).alias("longest"), F.col("run_first").isNull().alias("no_id"),
                                    F.col("run_first").alias("id"), "shard")).alias("first"),
                     F.sum("run_size").alias("size")))
    return (runs.join(F.broadcast(stitched), "text_sha256", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("size").isNull(), F.col("run_first")).otherwise(F.col("first.id")).alias("keep_id"),
                    F.coalesce("size", "run_size").cast("bigint").alias("group_size"),
                    ((F.col("place") == 1) & (F.col("size").isNull() | (F.col("shard") == F.col("first.shard"))))
                    .alias("kept"),
                    "text_sha256", F.col("length").cast("bigint").alias("n_chars")))


def drop_duplicates_by_content(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    rows = _sorted_runs(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                                    F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("rest")))
    firsts = rows.where(F.col("place") == 1)
    # A very frequent text still has one row per shard here, any other text one row.
    across = Window.partitionBy(F.sha2("content", 256)).orderBy(F.desc("length"), F.asc_nulls_last("id"), "shard")
    return (firsts.withColumn("place", F.row_number().over(across)).where(F.col("place") == 1)
            .select(*[F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns]))
