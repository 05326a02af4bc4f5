"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of ``m`` bands are computed for each document. Every pair of one
band from either collection is a table key, so ``2 m`` bands give ``m * m`` tables.
Documents that share a key are candidates; two of them are linked only when their
full shingle sets are similar enough. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.llm.text import SPACED, blocks, mix, words
from ratescope.session import materialize

BANDS, BAND_HASHES = 8, 2
BUCKET = 1024
FILTER_WORDS = 1 << 16
# Takes the sizes and data of a cell's members; the function it returns says which of them are like member i.
Likeness = Callable[[np.ndarray, list[bytes]], Callable[[int], np.ndarray]]
_PLACES = np.random.default_rng(5).integers(1, 2**62, 5, np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = np.random.default_rng(3).integers(1, 2**62, 2 * BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = np.random.default_rng(4).integers(1, 2**31, 256, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word shingles of every text.

    A text of fewer than ``size`` words has its whole sequence as one shingle, and a text
    without words has none.
    """
    hashes, rows = words(column, SPACED)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    full = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        full += padded[i:len(hashes) + i] * _PLACES[i % 5] * np.uint64(2 * (i // 5) + 1)
    full = mix(full)
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= size:
            yield np.unique(full[a:b - size + 1])
        elif b > a:
            yield mix((hashes[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield hashes[:0]


def _digest(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    with np.errstate(over="ignore"):
        return int((mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """256 bits, each from a permutation of its own.

    Each bit differs between two sets with half the probability that their minima differ,
    independently of the others, however small the sets are.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(256, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(low, (short[i:i + 256, None] * _SKETCH).min(0), out=low)
    return np.packbits((mix(low * np.uint64(3) + np.arange(256, dtype=np.uint64)) & np.uint64(1)).astype(bool)).tobytes()


def signatures(df: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """For every row its set's digest and size, the bands of both collections, and a 256-bit sketch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            node, count, bands, sketch = [], [], [], []
            for shingles in shingle_sets(batch.column(text), size):
                node.append(_digest(shingles))
                count.append(len(shingles))
                if len(shingles):
                    low = np.array([(shingles * s).min() for s in _SEEDS]).reshape(-1, BAND_HASHES)
                    bands.append(mix(low[:, 0] * np.uint64(3) + mix(low[:, 1])).view(np.int64))
                    sketch.append(_sketch(shingles))
                else:
                    bands.append(np.zeros(0, np.int64))
                    sketch.append(b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), pa.array(node, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["id", "node", "n", "bands", "sketch"])

    return df.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        add, "id long, node long, n long, bands array<long>, sketch binary")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """``bucket, node, blocks`` for every table key that two different sets or more share.

    Keys shared by the same sets are one bucket. ``blocks`` says in how many parts it should be compared.
    """
    first, second = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = (sets.where("n > 0").select("node", F.posexplode(first).alias("i", "a"), second.alias("rest"))
            .select("node", "i", "a", F.posexplode("rest").alias("j", "b"))
            .select("node", F.xxhash64("i", "j", "a", "b").alias("key")))
    window = Window.partitionBy("key")
    shared = keys.select("node", F.count("*").over(window).alias("size"), F.bit_xor(F.xxhash64("node")).over(window).alias("bucket"))
    return shared.where("size > 1").select("bucket", "node", F.ceil(F.col("size") / BUCKET).alias("blocks")).distinct()


def similar_sketches(similarity: float) -> Likeness:
    """Likeness of sets that may be similar enough, judged by their sizes and sketches."""
    # Bits differ with probability (1 - similarity) / 2; five deviations more are let through.
    share = (1 - similarity) / 2
    most = 256 * share + 5 * (256 * share * (1 - share))**0.5

    def of_cell(n: np.ndarray, sketches: list[bytes]) -> Callable[[int], np.ndarray]:
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(n), 4)

        def like(i: int) -> np.ndarray:
            near = np.bitwise_count(bits ^ bits[i]).sum(1, dtype=np.int32) <= most
            return near & (np.minimum(n, n[i]) >= similarity * np.maximum(n, n[i]))
        return like
    return of_cell


def similar_sets(percent: int) -> Likeness:
    """Likeness of full sets that share at least ``percent`` percent of their union."""
    def of_cell(n: np.ndarray, sets: list[bytes]) -> Callable[[int], np.ndarray]:
        _, shingles = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        starts = np.r_[0, np.cumsum(n)]
        own = np.zeros(shingles.max() + 1, np.int32)

        def like(i: int) -> np.ndarray:
            # Members are sorted by size, and only sizes near enough can be similar.
            a, b = np.searchsorted(100 * n, percent * n[i]), np.searchsorted(percent * n, 100 * n[i], "right")
            own[shingles[starts[i]:starts[i + 1]]] = 1
            both = np.add.reduceat(own[shingles[starts[a]:starts[b]]], starts[a:b] - starts[a])
            own[shingles[starts[i]:starts[i + 1]]] = 0
            found = np.zeros(len(n), bool)
            found[a:b] = 100 * both >= percent * (n[i] + n[a:b] - both)
            return found
        return like
    return of_cell


def _spanning(part: np.ndarray, like: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """For all groups that links between their members join, a link from each to the smallest of them."""
    waiting = np.ones(len(part), bool)
    for seed in range(len(part)):
        if waiting[seed]:
            joined = {int(part[seed])}
            reached = np.flatnonzero(part == part[seed]).tolist()
            waiting[reached] = False
            while reached and waiting.any():
                found = waiting & like(reached.pop())
                if found.any():
                    groups = np.unique(part[found])
                    joined.update(groups.tolist())
                    new = np.flatnonzero(waiting & np.isin(part, groups))
                    waiting[new] = False
                    reached.extend(new.tolist())
            least = min(joined)
            yield from ((least, other) for other in joined if other != least)


def spanning_links(cells: DataFrame, likeness: Likeness) -> DataFrame:
    """Links ``x, y`` that join the groups of each cell, at most one for each group.

    ``cells`` has ``cell, part, n, data``, one row for each member; ``part`` is the number of its group. All
    pairs of a cell are compared inside one task, and only the links that join groups leave it.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _then_none(batches):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            cell = table["cell"].to_numpy()
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            ends = np.r_[starts[1:], len(cell)]
            if batch is not None:  # the last cell may go on in the next batch
                rest = table.slice(starts[-1]).to_batches()[0]
                starts, ends = starts[:-1], ends[:-1]
            part, n = table["part"].to_numpy(), table["n"].to_numpy()
            found = []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if (part[a:b] != part[a]).any():
                    like = likeness(n[a:b], table["data"].slice(a, b - a).to_pylist())
                    found += _spanning(part[a:b], like)
            if found:
                x, y = np.unique(np.array(found), axis=0).T
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])

    dealt = cells.select("cell", "part", "n", "data").repartition("cell").sortWithinPartitions("cell", "n")
    return dealt.mapInArrow(link, "x long, y long")


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def facing_blocks(members: DataFrame) -> DataFrame:
    """Cells that bring every two members of different groups of a bucket together.

    Each cell holds two blocks of a bucket, so one bucket's work is spread over many tasks. The blocks of
    its largest group are not compared with each other.
    """
    parts = members.groupBy("bucket", "part").agg(F.count("*").alias("c"))
    sizes = parts.groupBy("bucket").agg(F.max(F.struct("c", "part")).alias("top"), F.sum("c").alias("all")).where("top.c < all")
    known = members.join(sizes, "bucket").withColumn("largest", F.ceil(F.col("blocks") * F.col("top.c") / F.col("all")))
    known = known.withColumn("others", F.ceil(F.col("blocks") * (F.col("all") - F.col("top.c")) / F.col("all")))
    inside, place = F.col("part") == F.col("top.part"), F.xxhash64("node", "bucket")
    known = known.withColumn("block", F.when(inside, F.col("others") + F.pmod(place, "largest")).otherwise(F.pmod(place, "others")))
    facing = F.sequence(F.lit(0).cast("long"), F.col("others") + F.when(inside, 0).otherwise(F.col("largest")) - 1)
    return known.withColumn("facing", F.explode(F.array_remove(facing, F.col("block")))).withColumn(
        "cell", F.xxhash64("bucket", F.least("block", "facing"), F.greatest("block", "facing")))


def linked_groups(buckets: DataFrame, about: DataFrame, likeness: Likeness) -> DataFrame:
    """``node, part`` of the groups that links within buckets form; a group's own smallest node is left out.

    ``buckets`` has ``bucket, node, blocks`` and ``about`` has ``node, n, data``. First each block is
    compared by itself, which joins most of a large group; then the blocks of larger buckets are
    compared with each other as far as their members are still in different groups.
    """
    block = F.pmod(F.xxhash64("bucket", "node"), "blocks")
    cells = buckets.join(about, "node").withColumns({"cell": F.xxhash64("bucket", block), "part": F.col("node")})
    groups = components(spanning_links(cells, likeness))
    large = buckets.where("blocks > 1")
    if large.isEmpty():
        return groups
    known = large.join(groups, "node", "left").withColumn("part", F.coalesce("part", "node"))
    links = spanning_links(facing_blocks(known).join(about, "node"), likeness)
    return components(links.unionAll(groups.select(F.col("node").alias("x"), F.col("part").alias("y"))))


def full_sets(df: DataFrame, text: str, wanted: DataFrame, size: int) -> DataFrame:
    """``node, n, data`` once for each wanted node: the size of its set and the sorted shingles.

    A bit table of fixed size, filled from the wanted nodes, goes to all tasks, so most
    other sets never leave them; the few that pass by chance are dropped by the join.
    """
    slot = F.col("node").bitwiseAND(64 * FILTER_WORDS - 1)
    table = np.zeros(FILTER_WORDS, np.int64)
    for word, bits in (wanted.groupBy(F.shiftright(slot, 6).alias("word"))
                       .agg(F.bit_or(F.expr("shiftleft(1L, cast(node & 63 as int))")).alias("bits")).collect()):
        table[word] = bits

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            node, found = [], []
            for shingles in shingle_sets(batch.column(text), size):
                at = _digest(shingles)
                if table[(at & 64 * FILTER_WORDS - 1) >> 6] >> (at & 63) & 1:
                    node.append(at)
                    found.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(found, pa.binary())], ["node", "data"])

    made = df.select(text).mapInArrow(sets, "node long, data binary")
    return made.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("data").alias("data")).select("node", (F.octet_length("data") / 8).cast("long").alias("n"), "data")


def components(links: DataFrame) -> DataFrame:
    """``node, part`` for every linked node: ``part`` is the smallest node it can reach.

    In each step every node hangs itself and its neighbours under the smallest of them, until every
    component is a star. Repeated links are dropped first, since the smallest node has one for each of its own.
    """
    ends = F.explode(F.array(F.struct(F.col("x").alias("u"), F.col("y").alias("v")), F.struct(F.col("y").alias("u"), F.col("x").alias("v"))))
    links = links.where("x <> y").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    while True:
        both = links.select("x", "y").distinct().select(ends.alias("ends")).select("ends.*")
        both = both.withColumn("low", F.least("u", F.min("v").over(Window.partitionBy("u"))))
        links = materialize(both.select(
            F.col("low").alias("x"), F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("y"),
            (F.col("v") == F.col("low")).alias("own"), ((F.col("u") != F.col("low")) & (F.col("v") != F.col("low"))).alias("moved")), "links")
        if not links.agg(F.max("moved")).first()[0]:
            # Each node but the smallest now has one neighbour, so its own link is its only one.
            return links.where("own").select(F.col("y").alias("node"), F.col("x").alias("part"))


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                          shingle: int = 5) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` percent similar.

    Returns one row for every input row: ``key``, ``n_shingles``, ``component_id`` (the
    smallest key of the group; groups are closed under links) and ``kept`` (whether the row
    has that key). Texts with equal sets always belong together. Null or wordless texts
    form groups of their own key; a null key comes last and is only a group's key when
    the group has no other. Repeated rows are all marked alike.

    Documents that share a bucket and whose sketches are alike form families. Within a family the full
    sets of all documents are compared. Both steps only pass on the links that join groups, so
    they grow with the number of documents and not with that of similar pairs.
    """
    rows = materialize(signatures(df, key, text, shingle), "signatures")
    sets = rows.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("bands").alias("bands"))
    buckets = materialize(shared_buckets(sets), "buckets")
    about = materialize(rows.join(buckets.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("n").alias("n"), F.first("sketch").alias("data")), "candidates")
    found = linked_groups(buckets, about, similar_sketches(percent / 100))
    found = found.unionAll(found.select(F.col("part").alias("node"), "part").distinct()).withColumnRenamed("part", "bucket")
    found = found.join(about.select("node", "n"), "node")
    weight = found.groupBy("bucket").agg(F.ceil(F.sum(F.col("n") + 1024) / (1024 * BUCKET)).alias("blocks"))
    families = materialize(found.join(weight, "bucket").select("bucket", "node", "blocks"), "families")
    full = materialize(full_sets(df, text, families.select("node"), shingle), "sets")
    groups = linked_groups(families, full, similar_sets(percent))
    named = rows.groupBy("node").agg(F.min("id").alias("id"))
    parts = named.join(groups, "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = parts.groupBy("part").agg(F.min("id").alias("component_id"))
    named = parts.join(least, "part").select("node", "component_id")
    wordless = rows.where("n = 0").withColumn("component_id", F.col("id"))
    out = rows.where("n > 0").join(named, "node").select("id", "n", "component_id").unionAll(
        wordless.select("id", "n", "component_id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
