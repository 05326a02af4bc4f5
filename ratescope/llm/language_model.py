"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs; the counts become files of sorted hash arrays in a
folder that all workers have mounted, and scoring maps these files into memory instead of
loading them. Both counting and scoring work on whole Arrow buffers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.llm.text import SPACED, blocks, mix, words
from ratescope.session import work_dir

END, START = np.uint64(0x3C6EF372FE94F82B), np.uint64(0x510E527FADE682D1)
HELD_TOKENS = 1 << 21
LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text, the pair key of each token, and text starts.

    A pair key holds 32 bits of the word before (a start mark for the first) and 32 of the word.
    """
    hashes, rows = words(column, SPACED)
    hashes = np.insert(hashes, rows[1:], END)
    starts = rows + np.arange(len(rows))
    before = np.r_[START, hashes[:-1]]
    before[starts[:-1]] = START
    return hashes, (before >> _32) << _32 | hashes >> _32, starts


def merged(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with their values summed."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], *(np.add.reduceat(v[order].astype(np.int64), first) for v in values)


def dealt(table: str, shards: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard (a range of keys) that has some of the sorted keys."""
    cuts = np.searchsorted(keys, (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64))
    cuts = np.r_[0, cuts, len(keys)]
    full = np.flatnonzero(np.diff(cuts))
    counts = counts.astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array([table] * len(full), pa.string()), pa.array(full, pa.int32()),
         pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
         pa.array([counts[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())], ["table", "shard", "keys", "counts"])


CHUNKS = "table string, shard int, keys binary, counts binary"


class Shards:
    """Sorted keys with columns of 32-bit values, in one memory-mapped file per key range."""

    def __init__(self, folder: str, table: str, shards: int, columns: int):
        self.files = [f"{folder}/{table}-{i}" for i in range(shards)]
        self.columns, self.maps = columns, {}

    @staticmethod
    def write(folder: str, table: str, shard: int, keys: np.ndarray, *values: np.ndarray) -> None:
        path = f"{folder}/{table}-{shard}"
        own = f"{path}.{os.getpid()}.{np.random.default_rng().integers(2**62)}"
        with open(own, "xb") as file:
            for part in (keys, *(v.astype(np.uint32) for v in values)):
                file.write(part.tobytes())
        os.replace(own, path)  # a task that runs twice leaves one whole file

    def _map(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self.maps:
            path = self.files[shard]
            size = os.path.getsize(path) if os.path.exists(path) else 0
            n = size // (8 + 4 * self.columns)
            raw = np.memmap(path, np.uint8, "r") if n else np.zeros(0, np.uint8)
            self.maps[shard] = raw[:8 * n].view(np.uint64), raw[8 * n:].view(np.uint32).reshape(self.columns, n)
        return self.maps[shard]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Values of sorted keys, one row for each column; 0 for a missing key."""
        out = np.zeros((self.columns, len(keys)))
        shards = len(self.files)
        cuts = np.r_[0, np.searchsorted(keys, (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64)), len(keys)]
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            there, values = self._map(int(shard))
            if len(there):
                at = np.minimum(np.searchsorted(there, keys[own]), len(there) - 1)
                out[:, own] = np.where(there[at] == keys[own], values[:, at], 0)
        return out


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from the number of keys with counts 1 to 4.

    Where too few keys tell (small corpora), half a count is taken off.
    """
    n1, n2, n3, n4 = counts
    if min(n1, n2, n3) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class LanguageModel:
    """Files and totals of a counted model."""

    def __init__(self, folder: str, shards: int, totals: dict[str, int], pair: np.ndarray, left: np.ndarray):
        self.folder, self.shards, self.totals = folder, shards, totals
        self.pair_discount, self.left_discount = discounts(pair), discounts(left)
        self.left_rest = float((self.left_discount[1:] * np.r_[left[:2], totals["kinds"] - left[:2].sum()]).sum())

    def score(self, column: pa.Array, tables: dict[str, Shards]) -> pd.DataFrame:
        """Tokens, known tokens and base-10 log probabilities of each text."""
        hashes, pairs, starts = tokens(column)
        total, kinds = self.totals["tokens"], self.totals["words"]
        word, at = np.unique(hashes, return_inverse=True)
        count = tables["word"].look_up(word)[0]
        base = np.log10((count + 0.5) / (total + 0.5 * (kinds + 1)))[at]
        # Kneser-Ney: the pair's discounted share, and the rest by how many words precede this one.
        pair, pair_at = np.unique(pairs, return_inverse=True)
        seen = tables["pair"].look_up(pair)[0]
        before, before_at = np.unique(pair >> _32 << _32, return_inverse=True)
        c, n1, n2, n3 = tables["before"].look_up(before)
        this, this_at = np.unique(pair << _32, return_inverse=True)
        left = tables["left"].look_up(this)[0]
        taken = self.left_discount[np.minimum(left, 3).astype(int)]
        low = (left - taken + self.left_rest / (self.totals["kinds"] + 1)) / max(1, self.totals["pairs"])
        if not self.totals["pairs"]:
            low = np.ones(len(left))
        rest = np.where(c > 0, (n1 * self.pair_discount[1] + n2 * self.pair_discount[2] + n3 * self.pair_discount[3]) / np.maximum(c, 1), 1.0)
        share = (seen - self.pair_discount[np.minimum(seen, 3).astype(int)]) / np.maximum(c, 1)[before_at]
        found = np.log10(share + rest[before_at] * low[this_at])[pair_at]
        sums = (np.add.reduceat(v.astype(float), starts[:-1]) for v in (np.ones(len(at)), (count > 0)[at], base, found))
        return pd.DataFrame(dict(zip(("n_tokens", "n_known", "base_score", "score"), sums, strict=True)))


def left_shards(shards: int) -> int:
    """Shards of the table by last word: every shard of pairs sends a row to each, and it is far smaller."""
    return max(1, shards // 32)


def mounted(path: str) -> str:
    """Local path of a folder that every worker has mounted."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{path} can't be memory-mapped; name a mounted folder shared by the cluster")
    return unquote(parts.path)


def count_model(df: DataFrame, text: str = "text", folder: str | None = None) -> LanguageModel:
    """Count words and word pairs of all rows and store the model's files.

    ``folder`` must be new and reachable by one path from all workers and from here; by default
    it lies under the session's checkpoint storage. Each task merges its counts before
    they are shuffled, as packed arrays by key range. A null text counts as its end token.
    An empty corpus gives a model in which every word is equally unknown.
    """
    spark = df.sparkSession
    folder = mounted(folder or work_dir(spark, "language-model"))
    os.makedirs(folder)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    few_shards = left_shards(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {"word": [], "pair": []}
        size = 0

        def out() -> Iterator[pa.RecordBatch]:
            for table, parts in held.items():
                if parts:
                    yield dealt(table, shards, *merged(*(np.concatenate(x) for x in zip(*parts, strict=True))))
                    parts.clear()

        for batch in blocks(batches, text):
            hashes, pairs, _ = tokens(batch.column(text))
            for table, keys in (("word", hashes), ("pair", pairs)):
                held[table].append(np.unique(keys, return_counts=True))
            size += len(hashes)
            if size > HELD_TOKENS:
                yield from out()
                size = 0
        yield from out()

    def store(group: pa.Table) -> pa.Table:
        table, shard = group["table"][0].as_py(), group["shard"][0].as_py()
        keys, counts = merged(np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint64),
                              np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint32))
        Shards.write(folder, table, shard, keys, np.minimum(counts, 2**32 - 1))
        few = [int((counts == i).sum()) for i in (1, 2, 3, 4)]
        totals = pa.table({"table": [f"{table} total"], "shard": pa.array([shard], pa.int32()), "keys": [b""],
                           "counts": [np.array([len(keys), counts.sum(), *few], np.int64).tobytes()]})
        if table != "pair":
            return totals
        context, *stats = merged(keys >> _32 << _32, counts, *(counts == i for i in (1, 2)), counts > 2)
        Shards.write(folder, "before", shard, context, *stats)
        left = dealt("left", few_shards, *merged(keys << _32, np.ones(len(keys), np.int64)))
        return pa.concat_tables([totals, pa.Table.from_batches([left])])

    chunks = df.select(text).mapInArrow(count, CHUNKS).groupBy("table", "shard").applyInArrow(store, CHUNKS)
    path = work_dir(spark, "counts")
    chunks.write.parquet(path)
    chunks = spark.read.parquet(path)
    lefts = chunks.where("table = 'left'").groupBy("table", "shard").applyInArrow(store, CHUNKS)
    sums = {}
    for row in chunks.where("table <> 'left'").unionAll(lefts).select("table", "counts").toLocalIterator():
        sums[row[0]] = sums.get(row[0], 0) + np.frombuffer(row[1], np.int64)
    word, pair, left = (sums.get(f"{t} total", np.zeros(6, np.int64)) for t in ("word", "pair", "left"))
    totals = {"tokens": int(word[1]), "words": int(word[0]), "pairs": int(pair[0]), "kinds": int(left[0])}
    return LanguageModel(folder, shards, totals, pair[2:], left[2:])


def score_texts(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens, n_known, base_score, score`` and ``perplexity`` to every row.

    ``score`` is the base-10 log probability of the whole text with its end token, and
    ``base_score`` that of a smoothed single-word model. A null text is its end token alone.
    """
    made = ("n_tokens", "n_known", "base_score", "score", "perplexity")
    keep = [c for c in df.columns if c not in made] if keep is None else keep

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {t: Shards(model.folder, t, model.shards, n) for t, n in (("word", 1), ("pair", 1), ("before", 4))}
        tables["left"] = Shards(model.folder, "left", left_shards(model.shards), 1)
        for batch in blocks(batches, text, 1 << 21):
            found = model.score(batch.column(text), tables)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *(pa.array(found[c].astype("int64")) for c in ("n_tokens", "n_known")),
                 *(pa.array(found[c]) for c in ("base_score", "score"))], [*keep, "n_tokens", "n_known", "base_score", "score"])

    new = {"n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"), "base_score": F.lit(0.0), "score": F.lit(0.0)}
    schema = df.select(*keep, *(c.alias(n) for n, c in new.items())).schema
    return (df.select(text, *(c for c in keep if c != text)).mapInArrow(score, schema)
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
