"""Search of benchmark phrases in training text through a positional inverted index.

The index is split by documents: each block stores, for every term of its documents, the
sorted list of positions. A phrase is found by intersecting the lists of its terms,
shifted by their place in the phrase, from the rarest term on. Postings never move
between tasks, and a frequent term costs no more than its occurrences in a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.llm.text import ALPHANUMERIC, blocks, words
from ratescope.session import materialize

INDEX = "keys array<long>, rows binary, terms binary, lists binary, positions binary"
INDEX_BYTES, QUERY_BYTES = 1 << 21, 1 << 24


def build_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all documents; one row for each block of about 2 MB of text.

    ``rows`` says where each document's words begin, ``lists`` where each term's
    positions begin. Null texts have no words.
    """
    size = INDEX_BYTES

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, size):
            hashes, rows = words(batch.column(text), ALPHANUMERIC)
            order = np.argsort(hashes, kind="stable")
            ranked = hashes[order]
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
            parts = (rows.astype(np.int64), ranked[starts], np.r_[starts, len(ranked)].astype(np.uint32), order.astype(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(key).cast(pa.int64()).to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                ["keys", "rows", "terms", "lists", "positions"])

    return materialize(df.select(F.col(key).cast("long").alias(key), text).mapInArrow(index, INDEX), "index")


class Phrases:
    """Windows of benchmark items as term hashes, grouped by their length."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        self.ids = ids
        hashes, rows = words(pa.array(texts, pa.string()), ALPHANUMERIC)
        found: dict[int, tuple[list, list]] = {}
        self.terms = []
        for item, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            self.terms.append(np.unique(hashes[a:b]))
            size = min(window, int(b - a))
            for i in range(a, b - size + 1) if size else ():
                at, of = found.setdefault(size, ([], []))
                at.append(hashes[i:i + size])
                of.append(item)
        self.rare: list[tuple[np.ndarray, int]] = []
        self.windows = {size: (np.array(at), np.array(of)) for size, (at, of) in found.items()}


    def choose_rare(self, known: np.ndarray, counts: np.ndarray, rare: int, missing: int) -> None:
        """Keep each item's ``rare`` rarest terms, rarest first, and how many of them must meet.

        ``known`` lists the sorted terms that occur in the whole corpus, with their ``counts``; equally frequent ones are
        taken by hash. ``missing`` of them may be absent, but none where an item has fewer terms.
        """
        for terms in self.terms:
            at = np.minimum(np.searchsorted(known, terms), len(known) - 1) if len(known) else terms[:0].astype(int)
            at = at[known[at] == terms] if len(known) else at
            at = at[np.argsort(counts[at], kind="stable")][:rare]
            self.rare.append((known[at], rare - missing if len(terms) >= rare else len(terms)))


def corpus_counts(index: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted terms occur in the indexed documents, and how often in all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for there, lists in zip(*(batch.column(c).to_pylist() for c in ("terms", "lists")), strict=True):
                there, lists = np.frombuffer(there, np.uint64), np.frombuffer(lists, np.uint32)
                _, ours, theirs = np.intersect1d(terms, there, assume_unique=True, return_indices=True)
                total[ours] += lists[theirs + 1].astype(np.int64) - lists[theirs]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    sums = index.select("terms", "lists").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    sums = sums.sort_values("term")
    return terms[sums["term"].to_numpy(int)], sums["n"].to_numpy(int)


class Postings:
    """One block of the index."""

    def __init__(self, rows: bytes, terms: bytes, lists: bytes, positions: bytes):
        self.rows, self.terms = np.frombuffer(rows, np.int64), np.frombuffer(terms, np.uint64)
        self.lists, self.positions = np.frombuffer(lists, np.uint32), np.frombuffer(positions, np.uint32)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Number of each term in the block's list of terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def at(self, term: int) -> np.ndarray:
        return self.positions[self.lists[term]:self.lists[term + 1]].astype(np.int64)

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.rows, position, "right") - 1

    def phrases(self, query: Phrases) -> Iterator[tuple[int, int, np.ndarray]]:
        """Item, length and start positions of every window that occurs inside one document."""
        for size, (terms, items) in query.windows.items():
            found = self.find(terms)
            for row in np.flatnonzero((found >= 0).all(1)):
                numbers = found[row]
                rare = np.argsort(self.lists[numbers + 1] - self.lists[numbers], kind="stable")
                starts = self.at(numbers[rare[0]]) - rare[0]
                for place in rare[1:]:
                    if not len(starts):
                        break
                    there = self.at(numbers[place]) - place
                    near = np.minimum(np.searchsorted(there, starts), len(there) - 1)
                    starts = starts[there[near] == starts]
                starts = starts[starts >= 0]
                starts = starts[self.document(starts) == self.document(starts + size - 1)]
                if len(starts):
                    yield items[row], size, starts

    def near(self, query: Phrases, span: int) -> Iterator[tuple[int, np.ndarray]]:
        """Item and positions of its rarest terms that have enough of the others within ``span`` words in the same document."""
        for item, (terms, needed) in enumerate(query.rare):
            found = self.find(terms)
            if not needed or np.count_nonzero(found >= 0) < needed:
                continue
            # Of any ``needed`` terms, one is among these.
            first = found[:len(terms) - needed + 1]
            at = np.concatenate([self.at(term) for term in first[first >= 0]] or [np.zeros(0, np.int64)])
            document = self.document(at)
            low, high = np.maximum(self.rows[document], at - span), np.minimum(self.rows[document + 1] - 1, at + span)
            met = np.zeros(len(at), int)
            for term in found[found >= 0]:
                there = self.at(term)
                met += np.searchsorted(there, high, "right") > np.searchsorted(there, low)
            if (met >= needed).any():
                yield item, at[met >= needed]


def search_index(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", window: int = 13,
                 rare: int = 6, missing: int = 1, span: int = 26) -> DataFrame:
    """Exact and proximity matches of benchmark items in every indexed document.

    Returns for each document ``key, n_words``, ``exact`` (item, first and past-the-last
    word of each stretch that its windows of ``window`` words cover; a shorter item
    is one window) and ``near``: items of whose ``rare`` terms that are rarest in the whole corpus all but
    ``missing`` lie within ``span`` words of one of the rarest. An item with fewer terms needs all of them.
    Documents without matches have empty lists; items without words match
    nothing. Items are read and searched in blocks of 16 MB of text, one after another, so any number
    of items can be searched.
    """
    def search(ids: list[str], texts: list[str | None]) -> DataFrame:
        query = Phrases(ids, texts, window)
        terms = np.unique(np.concatenate([*query.terms, np.zeros(0, np.uint64)]))
        query.choose_rare(*corpus_counts(index, terms), rare, missing)
        return _search(index, query, span)

    parts, ids, texts, size = [], [], [], 0
    for row in items.select(F.col(item).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= QUERY_BYTES:
            parts.append(materialize(search(ids, texts), "matches"))
            ids, texts, size = [], [], 0
    if ids or not parts:
        parts.append(search(ids, texts))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    if len(parts) > 1:
        found = found.groupBy("block", "row").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("exact")).alias("exact"), F.flatten(F.collect_list("near")).alias("near"))
    return found.select("key", "n_words", "exact", "near")


def _search(index: DataFrame, query: Phrases, span: int) -> DataFrame:
    stretch = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                postings = Postings(*(block[c] for c in ("rows", "terms", "lists", "positions")))
                count = len(block["keys"])
                exact, near = [[] for _ in range(count)], [set() for _ in range(count)]
                if len(postings.terms):
                    hits: dict[int, list] = {}
                    for item, size, starts in postings.phrases(query):
                        hits.setdefault(item, []).append((starts, starts + size))
                    for item, parts in hits.items():
                        start, end = (np.concatenate(x) for x in zip(*parts, strict=True))
                        order = np.argsort(start, kind="stable")
                        start, end = start[order], end[order]
                        document = postings.document(start)
                        reach = np.maximum.accumulate(end)
                        new = np.r_[True, (start[1:] > reach[:-1]) | (document[1:] != document[:-1])]
                        for a, b in zip(np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(start)], strict=True):
                            first = int(postings.rows[document[a]])
                            exact[document[a]].append({"item": query.ids[item], "start": int(start[a]) - first,
                                                       "end": int(reach[b - 1]) - first})
                    for item, at in postings.near(query, span):
                        for document in set(postings.document(at).tolist()):
                            near[document].add(query.ids[item])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["block"]] * count, pa.int64()), pa.array(range(count), pa.int64()),
                     pa.array(block["keys"], pa.int64()), pa.array(np.diff(postings.rows), pa.int64()),
                     pa.array(exact, stretch), pa.array([sorted(map(str, n)) for n in near], pa.list_(pa.string()))],
                    ["block", "row", "key", "n_words", "exact", "near"])

    blocks_ = index.withColumn("block", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return blocks_.mapInArrow(search, "block long, row long, key long, n_words long, "
                              "exact array<struct<item:string,start:long,end:long>>, near array<string>")


def words_hit(exact="exact"):
    """Column: how many words the stretches cover, overlaps counted once."""
    def step(done, s):
        return F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], s["end"]).alias("upto"))

    ordered = F.array_sort(F.transform(exact, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(ordered, nothing, step, lambda done: done["n"])
