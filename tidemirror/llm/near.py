"""Near-duplicate documents by weighted MinHash over word shingles.

A document is a multiset of five-word shingles.  Its signature follows the
BagMinHash scheme: every shingle owns random points in (weight level, time,
register), which form Poisson processes, and a register keeps the earliest
point at a level that the shingle's count reaches.  Two documents agree in a
register with a probability equal to their weighted Jaccard similarity.
Levels are grouped in intervals that double in size, so a shingle with a
count of ``c`` costs ``log2(c)`` processes, and points are made in order of
time, so most shingles need only their first one.

Registers are cut into bands.  Documents that agree in a whole band are
candidates, and their full multisets are compared before they are linked.

Groups of copies can be huge, so no step lists all pairs of a group.  Equal
texts are reduced to one row first.  Within a band, each document is compared
with one member: the one that shares bands with most documents, as the
original of many copies does.  Linked documents form a class.  Where a band still holds several classes, the documents outside its
largest class are compared with all members of other classes that their sizes
and unshared shingles allow, so that no link between classes is lost.

Texts without words have no shingles and are never near duplicates of
anything; texts of one to four words are one shingle.  Nulls count as empty
texts.  Rows that repeat an id belong to that id's class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemirror.session import released_shuffles

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
BITMAP_WORDS = 16
WORD = re.compile(r"\w+")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: a well-mixed 64-bit permutation."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Word to 64-bit hash; forgets everything when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, hashes: dict | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the text's word shingles, repeats included."""
    hashes = _WordHashes() if hashes is None else hashes
    words = np.array([hashes[w] for w in WORD.findall((text or "").lower())], dtype=np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        out = _mix(out * GOLDEN + words[k:k + n])
    out.sort()
    return out


def signatures(bags: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of ``registers`` values per sorted bag."""
    result = np.full((len(bags), registers), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = result.reshape(-1)
    sizes = np.array([len(b) for b in bags], dtype=np.int64)
    if not sizes.sum():
        return result
    values = np.concatenate(bags)
    owner = np.repeat(np.arange(len(bags), dtype=np.int64), sizes)
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    count = np.diff(np.append(at, len(values)))
    item, doc = values[at], owner[at]
    # Interval 0 is level 1; interval j holds the levels 2**(j-1)+1 to 2**j.
    parts = []
    below, width, j = 0, 1, 0
    while (reach := count > below).any():
        seed = _mix(item[reach] + np.uint64(int(GOLDEN) * (j + 1) % (1 << 64)))
        parts.append((seed, doc[reach], (count[reach] - below), np.full(reach.sum(), width)))
        below, width, j = below + width, below + width, j + 1
    state, doc, level, width = (np.concatenate(x) for x in zip(*parts, strict=True))
    time = np.zeros(len(state))
    latest = np.full(len(bags), np.inf)
    while len(state):
        state = _mix(state + GOLDEN)
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        time = time - np.log(uniform) / width
        going = time < latest[doc]
        state, doc, level, width, time = state[going], doc[going], level[going], width[going], time[going]
        if not len(state):
            break
        draw = _mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        register = ((draw >> np.uint64(32)) % np.uint64(registers)).astype(np.int64)
        # A point of a partly covered interval counts only up to the item's own level.
        hit = (width == 1) | ((draw & np.uint64(0xFFFFFFFF)).astype(np.int64) * width >> 32 < level)
        # Earliest time first, then the point's own bits, which become the register's value.
        stamp = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (state >> np.uint64(32))
        np.minimum.at(flat, doc[hit] * registers + register[hit], stamp[hit])
        active = np.flatnonzero(np.bincount(doc, minlength=len(bags)))
        worst = (result[active].max(axis=1) >> np.uint64(32)).astype(np.uint32)
        full = worst < np.uint32(0x7F800000)
        latest[active[full]] = np.nextafter(worst[full].view(np.float32), np.float32(np.inf)).astype(np.float64)
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for each signature."""
    low = (signature & np.uint64(0xFFFFFFFF)).reshape(len(signature), BANDS, ROWS)
    key = np.zeros((len(signature), BANDS), dtype=np.uint64)
    for r in range(ROWS):
        key = _mix(key * GOLDEN + low[:, :, r] + np.uint64(1))
    return key


def _batches(column: pa.Array, characters: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows that together hold about ``characters``."""
    start = total = 0
    for i, value in enumerate(column):
        total += len(value.as_py() or "")
        if total >= characters:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(column):
        yield start, len(column)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        for start, end in _batches(batch.column("text")):
            ids = batch.column("id").slice(start, end - start)
            bags = [shingles(t, hashes) for t in batch.column("text").slice(start, end - start).to_pylist()]
            keys = band_keys(signatures(bags)).view(np.int64)
            same = pa.array([xxhash.xxh3_128_digest(b.tobytes()) if len(b) else None for b in bags], pa.binary())
            offsets = np.arange(0, BANDS * (len(bags) + 1), BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, same, pa.ListArray.from_arrays(offsets, keys.reshape(-1)), pa.array(map(len, bags), pa.int32())],
                ["id", "same", "bands", "size"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multisets as sets: the k-th occurrence of a shingle has a hash of its own."""
    hashes = _WordHashes()
    for batch in batches:
        for start, end in _batches(batch.column("text")):
            sets = []
            for text in batch.column("text").slice(start, end - start).to_pylist():
                bag = shingles(text, hashes)
                index = np.arange(len(bag))
                fresh = np.ones(len(bag), dtype=bool)
                fresh[1:] = bag[1:] != bag[:-1]
                run = index - np.maximum.accumulate(np.where(fresh, index, 0))
                sets.append(np.where(run == 0, bag, _mix(bag + GOLDEN * run.astype(np.uint64))).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(start, end - start),
                 pa.ListArray.from_arrays(offsets, np.concatenate(sets))], ["id", "bag"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, a bitmap in which every shingle sets one bit."""
    for batch in _bags(batches):
        bags = batch.column("bag")
        owner = np.repeat(np.arange(len(bags)), np.diff(bags.offsets.to_numpy()))
        place = bags.flatten().to_numpy().view(np.uint64) % np.uint64(64 * BITMAP_WORDS)
        bits = np.zeros((len(bags), BITMAP_WORDS), dtype=np.uint64)
        np.bitwise_or.at(bits, (owner, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        offsets = np.arange(0, BITMAP_WORDS * (len(bags) + 1), BITMAP_WORDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(offsets, bits.reshape(-1).view(np.int64))], ["id", "bits"])


def _bits_missing(bits: str, other: str) -> Column:
    """How many bits of one bitmap the other lacks: at least as many shingles are not shared."""
    return reduce(add, [F.bit_count(F.col(bits)[i].bitwiseAND(F.bitwise_not(F.col(other)[i])))
                        for i in range(BITMAP_WORDS)])


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets of shingles are similar enough."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bags = texts.join(wanted, "id", "left_semi").mapInArrow(_bags, "id long, bag array<long>")
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return (pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
            .where(shared >= similarity * (F.size("bag_a") + F.size("bag_b") - shared))
            .select("a", "b"))


def _possible_pairs(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs across the classes of a band that could be similar enough.

    ``members`` has a band's documents with their ``class`` and the band's
    ``largest`` class.  A shingle that no other document here has cannot be
    shared.  The number of the other shingles and the sizes of two documents
    bound their similarity, and few documents of a large group outside its
    class pass that bound.  Lengths are compared before documents, so the work
    grows with the number of different lengths, not with that of pairs.  Last,
    bitmaps of the shingles tell how many two documents at least do not share.
    No bound excludes a pair that is similar enough.
    """
    bags = texts.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_bags, "id long, bag array<long>")
    own = (bags.select("id", F.explode("bag").alias("shingle"))
           .groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1")
           .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    bounded = (members.join(own, "id", "left")
               .withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
               .where(F.col("common") >= similarity * F.col("size")).drop("own").checkpoint())
    bitmaps = (texts.join(bounded.select("id").distinct(), "id", "left_semi")
               .mapInArrow(_bitmaps, "id long, bits array<long>").dropDuplicates(["id"]))
    bounded = bounded.join(bitmaps, "id").checkpoint()

    def possible(size: str, common: str, other_size: str, other_common: str, *more: Column) -> Column:
        most = F.least(common, other_common, *more)
        return most >= similarity * (F.col(size) + F.col(other_size) - most)

    strays = bounded.where("class <> largest").select(
        "band", "key", F.col("id").alias("a"), F.col("class").alias("a_class"), F.col("size").alias("a_size"),
        F.col("common").alias("a_common"), F.col("bits").alias("a_bits"))
    lengths = bounded.groupBy("band", "key", "size").agg(F.max("common").alias("most"))
    partners = (strays.join(lengths, ["band", "key"])
                .where(possible("a_size", "a_common", "size", "most")).drop("most"))
    shared = [F.col("a_size") - _bits_missing("a_bits", "bits"), F.col("size") - _bits_missing("bits", "a_bits")]
    return (partners.join(bounded, ["band", "key", "size"])
            .where((F.col("class") != F.col("a_class")) & possible("a_size", "a_common", "size", "common"))
            .where(possible("a_size", "a_common", "size", "common", *shared))
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())


def connected_classes(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each id in ``links`` (a, b): columns ``id``, ``class``.

    Each round, every node tells its neighbours the smallest id it knows, and
    takes over the class of its own class.  Rounds end when nothing changes.
    """
    links = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    classes = links.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("class")).checkpoint()
    while True:
        offers = (links.join(classes, links.b == classes.id).groupBy("a").agg(F.min("class").alias("offer")))
        closer = (classes.join(offers, classes.id == offers.a)
                  .select("id", F.least("class", "offer").alias("next"), "class"))
        roots = classes.select(F.col("id").alias("root"), F.col("class").alias("root_class"))
        moved = (closer.join(roots, closer.next == roots.root)
                 .select("id", F.least("next", "root_class").alias("next"), "class").checkpoint())
        classes = moved.select("id", F.col("next").alias("class"))
        if moved.where(F.col("next") != F.col("class")).isEmpty():
            return classes


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8) -> DataFrame:
    """One row per document with its ``class_id``, the smallest id of its class.

    ``class_size`` counts the ids of the class and ``copies`` those with the
    very same shingles.  Documents with no near duplicate are classes of their
    own.  Rows without an id are left out.
    """
    with released_shuffles(docs.sparkSession):
        return _near_duplicates(docs, id_col, text_col, similarity)


def _near_duplicates(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    texts = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text")).where("id IS NOT NULL")
    signed = (texts.mapInArrow(_sign, "id long, same binary, bands array<long>, size int")
              .checkpoint())
    unique = (signed.where("same IS NOT NULL").groupBy("same")
              .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"),
                   F.first("size").alias("size")))
    unique = unique.checkpoint()

    # Candidates: members that share a band, compared with one of them chosen per band.
    in_band = unique.select("id", "size", F.posexplode("bands").alias("band", "key"))
    sizes = in_band.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = (in_band.join(sizes, ["band", "key"])
              .withColumn("weight", F.sum("n").over(Window.partitionBy("id"))).checkpoint())
    hubs = shared.groupBy("band", "key").agg((-F.max(F.struct("weight", (-F.col("id")).alias("id")))["id"]).alias("b"))
    pairs = shared.join(hubs, ["band", "key"]).select(F.col("id").alias("a"), "b")
    links = _verified(pairs, texts, similarity).checkpoint()
    classes = connected_classes(links)

    # Bands that still hold several classes: compare across classes.
    placed = (shared.join(classes, "id", "left")
              .select("id", "band", "key", "size", F.coalesce("class", "id").alias("class")))
    mixed = (placed.groupBy("band", "key", "class").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("band", "key").agg(F.max(F.struct("n", "class"))["class"].alias("largest"),
                                         F.count(F.lit(1)).alias("classes"))
             .where("classes > 1").select("band", "key", "largest"))
    tested = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = (_possible_pairs(placed.join(mixed, ["band", "key"]).checkpoint(), texts, similarity)
              .join(tested, ["a", "b"], "left_anti"))
    late = _verified(across, texts, similarity).checkpoint()
    if not late.isEmpty():
        classes = connected_classes(links.union(late))

    resolved = (unique.select("same", F.col("id").alias("first"), "copies")
                .join(classes.withColumnRenamed("id", "first"), "first", "left")
                .withColumn("class", F.coalesce("class", "first")))
    totals = resolved.groupBy("class").agg(F.sum("copies").alias("class_size"))
    resolved = resolved.join(totals, "class")
    return (signed.select("id", "same").join(resolved, "same", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"),
                    F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies")))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       similarity: float = 0.8) -> DataFrame:
    """The documents without their near duplicates: of each class the smallest id stays.

    Rows without an id stay.
    """
    classes = near_duplicates(docs, id_col, text_col, similarity)
    dropped = classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
