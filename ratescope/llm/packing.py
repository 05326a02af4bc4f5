"""Packing of documents into training sequences along a space-filling curve.

Token sets of documents are projected to a few dimensions. Hilbert's curve visits nearby
points one after the other, so sorting by the place on the curve puts similar documents
next to each other, and sequences cut from that order hold related text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.llm.text import mix
from ratescope.session import work_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIMENSIONS, BITS = 3, 10


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on Hilbert's curve of integer points (one row each) on a grid of ``2**bits`` per side.

    Uses the transposed form of the index (Skilling, 2004): undo the rotations from the
    coarsest bit down, turn the result into a Gray code, and interleave the bits.
    """
    x = points.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        low = q - one
        for i in range(len(x)):
            up = (x[i] & q) > 0
            swap = np.where(up, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(up, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        flip ^= np.where((x[-1] & q) > 0, q - one, np.uint64(0))
    x ^= flip
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << one | (axis >> np.uint64(bit) & one)
    return key.astype(np.int64)


def curve_points(token_sets: list[np.ndarray]) -> np.ndarray:
    """Grid point of each set of tokens: a random projection of its hashed 0/1 vector, spread evenly."""
    points = np.zeros((len(token_sets), DIMENSIONS))
    for i, tokens in enumerate(token_sets):
        for d in range(DIMENSIONS):
            signs = (mix(tokens.astype(np.uint64) + np.uint64((d + 1) << 32)) >> np.uint64(63)).astype(float)
            points[i, d] = (2 * signs - 1).sum() / max(1, len(tokens))**0.5
    return np.minimum((1 << BITS) - 1, (1 << BITS) / (1 + np.exp(-1.7 * points))).astype(np.int64)


def added_tokens(ranks: str) -> dict[str, int]:
    """Whole tokens such as ``<|endoftext|>`` with their ids, from the JSON file beside the vocabulary file, if any."""
    path = os.path.splitext(ranks)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file).get("added_tokens", ())}


def tokenize(df: DataFrame, key: str, text: str, ranks: str, end: int) -> DataFrame:
    """Store ``key, curve, tokens`` (unsigned 32-bit ids with ``end`` last) of every document.

    The vocabulary file is read where this is called and sent to the tasks.
    """
    with open(ranks, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    added = added_tokens(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens=added)
        small = np.uint16 if max(end, len(known), *added.values()) < 1 << 16 else np.uint32
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.append(coder.encode_to_numpy(t or "", allowed_special="all"), np.uint32(end)).astype(small)
                       for t in part.column(text).to_pylist()]
                curve = hilbert_key(curve_points([np.unique(i) for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).cast(pa.int64()), pa.array(curve, pa.int64()), pa.array([i.itemsize for i in ids], pa.int32()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["key", "curve", "width", "tokens"])

    made = df.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        encode, "key long, curve long, width int, tokens binary")
    path = work_dir(df.sparkSession, "tokens")
    made.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def pack_documents(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 2048, ranks: str | None = None,
                   end: int = 1) -> DataFrame:
    """Cut documents, in the order of the curve, into sequences of ``length`` tokens.

    Returns a row for each piece: ``key``, ``start`` (tokens of the document before it),
    ``ids`` (little-endian unsigned 32-bit tokens), ``doc_tokens``, ``sequence_id`` and ``offset``
    (its place in the sequence). Every document ends with the token ``end``; a null or empty
    text is that token alone. Equal texts are spread by a hash of their key within their
    place on the curve, so any number of copies can be split between tasks.

    Each task packs one stretch of the curve. What is left at its end goes into
    sequences whose lengths are powers of two, so nothing is padded.

    ``ranks`` is a vocabulary file of token ranks; by default ``byte_bpe_50k.tiktoken`` in
    the folder named by the environment variable TOKENIZER_DIR. Added tokens come from the
    JSON file of the same name beside it; where a text spells one out, it becomes that token.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = tokenize(df, key, text, ranks, end)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # pieces of the open sequence: key, start, ids, doc_tokens
        filled = 0

        def closed(pieces: list[tuple], number: int) -> list[tuple]:
            offset, rows = 0, []
            for doc, start, ids, total in pieces:
                rows.append((doc, start, ids.astype("<u4").tobytes(), total, number, offset))
                offset += len(ids)
            return rows

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            rows = []
            for doc, width, data in zip(*(batch.column(c).to_pylist() for c in ("key", "width", "tokens")), strict=True):
                ids, start = np.frombuffer(data, f"<u{width}"), 0
                while start < len(ids):
                    piece = ids[start:start + length - filled]
                    held.append((doc, start, piece, len(ids)))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        rows += closed(held, number)
                        held, filled, number = [], 0, number + 1
            yield batch_of(rows)
        rows = []
        while filled:
            room, now = 1 << filled.bit_length() - 1, []
            filled -= room
            while room:
                doc, start, ids, total = held.pop(0)
                now.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    held.insert(0, (doc, start + room, ids[room:], total))
                room -= len(now[-1][2])
            rows += closed(now, number)
            number += 1
        yield batch_of(rows)

    order = ["curve", F.xxhash64("key")]
    return (tokens.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "width", "tokens")
            .mapInArrow(pack, "key long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("key", key))
