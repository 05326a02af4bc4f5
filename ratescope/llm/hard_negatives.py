"""Hard negatives for contrastive training, found with an inverted multi-index.

The halves of all vectors are quantised apart from each other, and each pair of codewords is a cell. For
an anchor, no vector of a cell can score more than the sum of its two halves' bounds: the product with the
codeword plus the anchor half's length times the codeword's radius. A heap visits the cells by falling
bound (multi-sequence order), so a search ends as soon as no cell that is left can change its
result. The results are exact; the codebooks only decide how soon a search may end.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.session import materialize

GROUP_ROWS, LEAST_GROUP_ROWS = 1 << 18, 1 << 12
TRAINING_ROWS, TRAINING_STEPS = 1 << 13, 5
CODEWORDS, VISITED_ROWS = 64, 1024


class HalfSpaceCells:
    """Vectors in the cells of two codebooks, one for either half of the dimensions.

    The codebooks are fitted to the first ``TRAINING_ROWS`` vectors; all are indexed.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        k = int(max(1, min(CODEWORDS, (len(ids) / 32) ** 0.5)))
        self.parts = [slice(0, half), slice(half, None)]
        self.books, self.radii, codes = [], [], []
        for part in self.parts:
            book = self._fit(vectors[:TRAINING_ROWS, part].astype(float), k)
            code, away = self._nearest(vectors[:, part], book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, away)
            self.books.append(book)
            self.radii.append(radius)
            codes.append(code)
        cells = codes[0] * len(self.books[1]) + codes[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.first = np.searchsorted(cells[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))

    @staticmethod
    def _nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, away = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for at in range(0, len(vectors), 1 << 14):
            rows = vectors[at:at + (1 << 14)].astype(float)
            code[at:at + len(rows)] = near = ((book**2).sum(1) - 2 * rows @ book.T).argmin(1)
            away[at:at + len(rows)] = np.sqrt(((rows - book[near]) ** 2).sum(1))
        return code, away

    @classmethod
    def _fit(cls, vectors: np.ndarray, k: int) -> np.ndarray:
        """Codewords by Lloyd's steps from evenly spaced vectors; words without vectors are dropped."""
        book = np.unique(vectors[np.linspace(0, len(vectors) - 1, k).astype(int)], axis=0)
        for _ in range(TRAINING_STEPS):
            code, _ = cls._nearest(vectors, book)
            sums = np.zeros_like(book)
            np.add.at(sums, code, vectors)
            n = np.bincount(code, minlength=len(book))
            book = sums[n > 0] / n[n > 0, None]
        return book

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[slice | np.ndarray, float]]:
        """Rows by falling bound of their cells, some cells at a time, with the bound of all rows not yet given."""
        bounds, orders = [], []
        for part, book, radius in zip(self.parts, self.books, self.radii, strict=True):
            half = anchor[part].astype(float)
            bound = book @ half + np.sqrt(half @ half) * radius
            orders.append(np.argsort(-bound))
            bounds.append(bound[orders[-1]].tolist())
        (one, two), (left, right) = bounds, orders
        heap, rows, held = [(-(one[0] + two[0]), 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-(one[i] + two[j + 1]), i, j + 1))
            if not j and i + 1 < len(one):
                heapq.heappush(heap, (-(one[i + 1] + two[0]), i + 1, 0))
            cell = left[i] * len(two) + right[j]
            a, b = self.first[cell], self.first[cell + 1]
            if b > a:
                rows.append(np.arange(a, b))
                held += b - a
            if held >= VISITED_ROWS or held and not heap:
                yield np.concatenate(rows), -heap[0][0] if heap else -np.inf
                rows, held = [], 0


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > 8 * n:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
        return some[np.lexsort((ids[some], -scores[some]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def nearest_alike(cells: HalfSpaceCells, anchor: dict, vector: np.ndarray, n: int) -> list[tuple]:
    """The ``n`` best ``(id, score)`` among other rows with the anchor's label."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for rows, bound in cells.visit(vector):
        rows = rows[(cells.labels[rows] == anchor["label"]) & (cells.ids[rows] != anchor["id"])]
        ids, scores = np.r_[ids, cells.ids[rows]], np.r_[scores, cells.vectors[rows] @ vector]
        top = best(scores, ids, n)
        ids, scores = ids[top], scores[top]
        if len(ids) == n and bound + 0.5 < scores[-1]:  # scores are whole numbers
            break
    return list(zip(ids.tolist(), scores.astype(np.int64).tolist(), strict=True))


def windows_below(cells: HalfSpaceCells, anchor: dict, vector: np.ndarray, n: int, low: int, high: int) -> list[tuple]:
    """For each positive, the ``n`` best ``(positive id, positive score, id, score)`` among rows of other labels
    that score between ``low`` and ``high`` percent of it."""
    found = {(p["id"], p["score"]): (np.zeros(0, np.int64), np.zeros(0)) for p in anchor["positives"]}
    wanted = set(found)
    for rows, bound in cells.visit(vector):
        rows = rows[cells.labels[rows] != anchor["label"]]
        ids, scores = cells.ids[rows], (cells.vectors[rows] @ vector).astype(float)
        for positive in list(wanted):
            inside = (100 * scores >= low * positive[1]) & (100 * scores <= high * positive[1])
            have, have_scores = found[positive]
            if inside.any():
                have, have_scores = np.r_[have, ids[inside]], np.r_[have_scores, scores[inside]]
                top = best(have_scores, have, n)
                found[positive] = have, have_scores = have[top], have_scores[top]
            if 100 * (bound + 0.5) < low * positive[1] or len(have) == n and bound + 0.5 < have_scores[-1]:
                wanted.remove(positive)
        if not wanted:
            break
    return [(*p, i, int(s)) for p, (ids, scores) in found.items() for i, s in zip(ids.tolist(), scores, strict=True)]


def search(rows: DataFrame, anchors: DataFrame, groups: int, find: Callable, schema: str) -> DataFrame:
    """``find`` for every anchor in every group of rows.

    ``rows`` (``id, label, vector``) are dealt by a hash of their id into groups of bounded size, each
    indexed in one task, and all anchors pass by each group; a common vector or label is spread evenly.
    """
    names = [f.split()[0] for f in schema.split(", ")]
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    stream = rows.withColumns({"group": F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"), "asks": F.lit(False)}).unionByName(
        anchors.withColumns({"group": every, "asks": F.lit(True)}), allowMissingColumns=True)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, cells = None, [], None
        for batch in batches:
            of = batch.column("group").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.r_[0, np.flatnonzero(np.diff(of)) + 1, len(of)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(a, b - a)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = part.column("vector").flatten().to_numpy().reshape(b - a, -1)
                if of[a] // 2 != group:
                    group, held, cells = of[a] // 2, [], None
                if of[a] % 2 == 0:
                    held.append((ids, labels, vectors))
                    continue
                if held:
                    cells, held = HalfSpaceCells(*map(np.concatenate, zip(*held, strict=True))), []
                if cells is None:
                    continue
                asked = part.drop_columns(["vector"]).to_pylist()
                found = [(i, *f) for i, row, vector in zip(ids.tolist(), asked, vectors, strict=True) for f in find(cells, row, vector)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    return stream.repartition("group").sortWithinPartitions("group", "asks").mapInArrow(answers, schema)


def mine_hard_negatives(df: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For rows where ``anchors`` holds, rows of other labels that score a little less than the best of their own.

    Components are scaled and floored to whole numbers, and a score is their inner product with the anchor; higher
    scores come first, ties by smaller key. An anchor's positives are its best ``positives`` other rows of the same
    label. For each of them, the best ``negatives`` rows of other labels with a score between ``low`` and
    ``high`` percent of the positive's are returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. An anchor or positive without any has no row.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part. Shorter vectors count
    as filled up with zeros. Equal rows count once, and rows that share an anchor's key are never its partners.
    Scores are exact up to 2^53.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~bad).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")).distinct()
    rows = materialize(rows, "vectors")
    n, length = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    length = max(2, length)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector"))))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, -(-n // min(GROUP_ROWS, max(LEAST_GROUP_ROWS, n // tasks))))
    asking, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    alike = search(rows, asking, groups, lambda c, a, v: nearest_alike(c, a, v, positives), "anchor_id long, id long, score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    alike = (alike.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
             .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    near = search(rows, materialize(asking.join(alike, "id"), "anchors"), groups,
                  lambda c, a, v: windows_below(c, a, v, negatives, low, high),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
