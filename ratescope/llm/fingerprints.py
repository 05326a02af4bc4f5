"""Context-triggered piecewise hashes: short fingerprints that stay close when texts are edited."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.text import buffers, mix, powers

WINDOW = 7
LEAST_BLOCK = 3
LENGTH = 64
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_RANDOM = np.random.default_rng(8).integers(0, 2**63, 256, np.uint64)


def fingerprint(data: np.ndarray) -> str:
    """``block:signature:signature at twice the block`` of a text's UTF-8 bytes.

    A hash of the last seven bytes ends a piece wherever it is divisible by the block
    size; each piece adds one letter. The block size is the largest ``3 * 2^k`` that
    still gives half of the full length of 64 letters. Pieces beyond the 64th
    are hashed together into the last letter, so the whole text counts.
    An empty text has empty signatures.
    """
    n = len(data)
    if not n:
        return f"{LEAST_BLOCK}::"
    up, down = powers(n)
    values = _RANDOM[data]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:n], dtype=np.uint64)))
    ends = np.arange(1, n + 1)
    starts = np.maximum(ends - WINDOW, 0)
    rolling = mix((sums[ends] - sums[starts]) * down[starts]) >> np.uint64(20)

    def signature(block: int) -> str:
        cuts = np.flatnonzero(rolling % np.uint64(block) == 0)[:LENGTH - 1] + 1
        first = np.concatenate(([0], cuts))
        last = np.concatenate((cuts, [n]))
        if first[-1] == n:
            first, last = first[:-1], last[:-1]
        pieces = mix((sums[last] - sums[first]) * down[first]) >> np.uint64(58)
        return _LETTERS[pieces.astype(np.int64)].tobytes().decode()

    block = LEAST_BLOCK
    while block * LENGTH < n:
        block *= 2
    found = signature(block)
    while len(found) < LENGTH // 2 and block > LEAST_BLOCK:
        block //= 2
        found = signature(block)
    return f"{block}:{found}:{signature(2 * block)}"


def likeness(a, b):
    """Column: how alike two fingerprints are, 0 to 1.

    Signatures are compared where both were made with one block size: one minus their
    edit distance over the longer length. Block sizes more than a factor of two apart
    have nothing in common and give 0; equal fingerprints give 1.
    """
    def part(c, i):
        return F.split(c, ":")[i]

    def alike(x, y):
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 0.0).otherwise(1.0 - F.levenshtein(x, y) / longer)

    p, q = part(a, 0).cast("long"), part(b, 0).cast("long")
    return (F.when(a == b, 1.0)
            .when(p == q, F.greatest(alike(part(a, 1), part(b, 1)), alike(part(a, 2), part(b, 2))))
            .when(p == 2 * q, alike(part(a, 1), part(b, 2)))
            .when(q == 2 * p, alike(part(a, 2), part(b, 1)))
            .otherwise(0.0))


def fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints (``columns``: text column to new name).

    Other columns stay. A null text counts as empty.
    """
    kept = [c for c in df.columns if c not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in columns:
                data, rows = buffers(batch.column(text))
                found.append(pa.array([fingerprint(data[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)],
                                      pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found],
                                             [*kept, *columns.values()])

    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(n, T.StringType()) for n in columns.values()])
    return df.mapInArrow(add, schema)


def packed_texts(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``packed`` (the compressed text) of every row; a null text counts as empty."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=6)
        for batch in batches:
            data, rows = buffers(batch.column("text"))
            texts = [data[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(map(fingerprint, texts), pa.string()), pa.array([coder.compress(t.tobytes()) for t in texts], pa.binary())],
                ["key", "fingerprint", "packed"])

    found = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(pack, "key long, fingerprint string, packed binary")
    return found.withColumnRenamed("key", key)


def tails_replaced(df: DataFrame, key: str, parts: int = 4) -> DataFrame:
    """Fingerprints of packed texts and of copies whose last ``1 / parts`` comes from the start of the next text.

    ``df`` has ``key, fingerprint, packed, next_fingerprint, next_packed``. Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdDecompressor()
        for batch in batches:
            sizes, hashes, found = [], [], []
            for packed, after in zip(batch.column("packed"), batch.column("next_packed"), strict=True):
                text = coder.decompress(packed.as_buffer()).decode()
                cut = len(text) // parts
                start = coder.decompress(after.as_buffer())[:4 * cut].decode(errors="ignore")[:cut]
                edited = (text[:len(text) - cut] + start).encode()
                sizes.append(len(text))
                hashes.append(hashlib.sha256(edited).hexdigest())
                found.append(fingerprint(np.frombuffer(edited, np.uint8)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.string()), batch.column("fingerprint"),
                 pa.array(found, pa.string()), batch.column("next_fingerprint")],
                ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    schema = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    return df.withColumnRenamed(key, "key").mapInArrow(edit, schema).withColumnRenamed("key", key)


def with_next(df: DataFrame, key: str, columns: Sequence[str] = ("text",), keys: DataFrame | None = None) -> DataFrame:
    """Rows ``key``, the text or binary ``columns``, and ``next_<column>`` with the values of the row after it in key order.

    The last row is followed by the first. Null keys come first; rows with equal keys
    follow each other by a hash of their values. A null next value is empty. Key ranges of about equal counts are
    sorted apart from each other, and the first row of a range is also sent to the range before it,
    so only range boundaries reach Spark's driver. ``keys`` may be a cheaper table with the same keys, from
    which the ranges are found.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-2**63))
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(key, *columns).withColumn("_k", place)
    keys = (df if keys is None else keys).select(place.alias("_k"))
    cuts = keys.agg(F.percentile_approx("_k", [i / ranges for i in range(1, ranges)])).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    within = F.size(F.filter(cuts, lambda cut: cut <= F.col("_k")))
    rows = rows.withColumn("_range", within)
    first = sorted(tuple(r) for r in keys.groupBy(within.alias("_range")).agg(F.min("_k")).collect()) or [(0, 0)]
    before = F.create_map(*(F.lit(x) for i, (_, k) in enumerate(first) for x in (k, first[i - 1][0])))
    here = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    there = F.struct(before[F.col("_k")].alias("range"), F.lit(True).alias("copy"))
    rows = rows.withColumn("_to", F.explode(F.when(
        before[F.col("_k")].isNull(), F.array(here)).otherwise(F.array(here, there))))
    order = Window.partitionBy("_to.range").orderBy("_to.copy", "_k", F.xxhash64(*columns))
    after = {f"next_{c}": F.lead(F.coalesce(c, F.lit("").cast(df.schema[c].dataType))).over(order) for c in columns}
    return rows.withColumns(after).where(~F.col("_to.copy")).select(key, *columns, *after)
