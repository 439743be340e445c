"""Mix sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of documents.  With a weight of ``w`` its
block ``k`` is released at slot ``floor(k / w)`` and due by slot
``ceil((k + 1) / w)``.  Serving the released block with the earliest deadline
in every slot keeps each source, at every point of the stream, within less
than one block of its target.

Weights are fractions of ``period`` slots, so the schedule repeats.  It is
computed for one period only, which is a small table whatever the corpus
holds; each document finds its slot from its number within its source.

Documents are numbered in a reproducible random order.  Numbering is done in
shards, so one source may hold most of the corpus.  A null source is a source
of its own.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F


ADDED = ("mix_slot", "mix_order", "in_mix")


def fair_schedule(quotas: Mapping[str, int]) -> list[tuple[str, int]]:
    """The source and block number served in each slot of one period.

    ``quotas`` are blocks per period; the period is their sum.  Every block is
    served between its release and its deadline.
    """
    period = sum(quotas.values())
    releases: dict[int, list] = {}
    for source, quota in quotas.items():
        for k in range(quota):
            due = -(-(k + 1) * period // quota)
            releases.setdefault(k * period // quota, []).append((due, str(source), source, k))
    ready: list = []
    slots = []
    for slot in range(period):
        for block in releases.get(slot, []):
            heapq.heappush(ready, block)
        _, _, source, k = heapq.heappop(ready)
        slots.append((source, k))
    return slots


def quotas_from_weights(weights: Mapping, period: int) -> dict:
    """Whole blocks per period, at least one for each source with a weight above zero.

    Rounding moves a source by less than one block per period, unless it is
    too small for one.
    """
    total = sum(w for w in weights.values() if w > 0)
    exact = {s: w * period / total for s, w in weights.items() if w > 0}
    quotas = {s: max(1, int(x)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s))):
        if sum(quotas.values()) >= period:
            break
        quotas[s] += 1
    return quotas


def capped_weights(counts: Mapping, largest_share: float) -> dict:
    """Weights in proportion to the sources' sizes, with no source above ``largest_share``.

    With too few sources for that share, none is held back.
    """
    if len(counts) * largest_share < 1:
        return {s: float(n) for s, n in counts.items()}
    low, high = 0.0, float(max(counts.values()))
    for _ in range(60):
        limit = (low + high) / 2
        capped = [min(n, limit) for n in counts.values()]
        if max(capped) > largest_share * sum(capped) * (1 + 1e-9):
            high = limit
        else:
            low = limit
    return {s: min(float(n), high) for s, n in counts.items()}


def mix_sources(docs: DataFrame, weights: Mapping | None = None, id_col: str = "doc_id",
                source_col: str = "source", largest_share: float = 0.4, block: int = 16,
                period: int = 10_000) -> DataFrame:
    """Add each document's place in the mixed stream.

    ``weights`` maps sources to target weights; sources without one are left
    out of the mix.  Without ``weights`` the targets are the sources' own
    sizes, with no source above ``largest_share``.

    Added columns: ``mix_slot`` (the block's slot), ``mix_order`` (place in
    the stream, with gaps where a source has run out) and ``in_mix``: false
    for a source's documents beyond the point where the mix would need more
    of the other sources than there are.  They keep their slots, so a longer
    stream can still be cut.  Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"),
                    F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    counts = {r[0]: r[1] for r in d.groupBy("source").count().collect()}  # one row per source
    if weights is None:
        targets = capped_weights(counts, largest_share)
        length = sum(targets.values())
    else:
        targets = {s: weights[s] / sum(weights.values()) for s in counts if weights.get(s, 0) > 0}
        length = min((counts[s] / w for s, w in targets.items()), default=0)
    total = sum(targets.values())
    quotas = quotas_from_weights(targets, max(period, len(targets)))
    slots = sum(quotas.values())
    # One row per slot of the period, so small enough to send to every task.
    schedule = F.broadcast(spark.createDataFrame(
        [(s, k, slot) for slot, (s, k) in enumerate(fair_schedule(quotas))],
        "source string, turn int, slot int"))
    shares = F.broadcast(spark.createDataFrame(
        [(s, quotas[s], int(round(length * targets[s] / total))) for s in targets],
        "source string, quota int, wanted long"))

    # Number the documents of each source: within shards, then across them.
    d = (d.withColumn("random", F.xxhash64("id", F.lit(17)))
         .withColumn("shard", F.pmod(F.shiftright("random", 32), F.lit(shards))))
    across = Window.partitionBy("source").orderBy("shard")
    before = (d.groupBy("source", "shard").agg(F.count(F.lit(1)).alias("n"))
              .select("source", "shard", (F.sum("n").over(across) - F.col("n")).alias("before")))
    within = Window.partitionBy("source", "shard").orderBy("random", "id")
    numbered = _join(d.withColumn("place", F.row_number().over(within)), before, "source", "shard")
    placed = _join(numbered.withColumn("place", F.col("place") + F.col("before") - 1), shares, "source")
    placed = _join(placed.withColumn("block", F.floor(F.col("place") / block))
                   .withColumn("turn", F.pmod("block", "quota").cast("int")), schedule, "source", "turn")
    slot = (F.floor(F.col("block") / F.col("quota")) * slots + F.col("slot")).cast("bigint")
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ADDED],
                         slot.alias("mix_slot"),
                         (slot * block + F.pmod("place", F.lit(block))).cast("bigint").alias("mix_order"),
                         F.coalesce(F.col("place") < F.col("wanted"), F.lit(False)).alias("in_mix"))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on keys that may be null."""
    renamed = right.select(*[F.col(c).alias(f"{c}_key") if c in keys else F.col(c) for c in right.columns])
    same = [F.col(k).eqNullSafe(F.col(f"{k}_key")) for k in keys]
    return left.join(renamed, same, "left").drop(*[f"{k}_key" for k in keys])


def mixed_stream(docs: DataFrame, only_mix: bool = False, id_col: str = "doc_id", **options) -> DataFrame:
    """All documents with their own columns, sorted into the order of the stream.

    Documents beyond the mix (those without ``in_mix``) follow at its end, and
    are left out only with ``only_mix``.  Written to files, part after part
    holds the stream from its start.  ``options`` are those of ``mix_sources``.
    """
    mixed = mix_sources(docs, id_col=id_col, **options)
    if only_mix:
        mixed = mixed.where("in_mix")
    # Sources without a weight have no place in the stream; the hash spreads them over the last parts.
    order = [F.desc("in_mix"), F.asc_nulls_last("mix_order"), F.xxhash64(id_col)]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)
