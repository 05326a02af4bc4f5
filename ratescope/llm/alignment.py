"""Alignment of the tokens that two tokenizers cut from the same texts.

Both tokenizers see the same bytes, so two tokens are linked where their byte ranges overlap, and
texts fall into groups at the bytes where both have a boundary. All documents of a batch are
walked at the same time: one state vector holds a pointer into either token list for each of
them, and every step emits a link for each document, moves on the pointer that is behind (both at
a common boundary) and drops the documents that are finished.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.packing import PATTERN
from ratescope.llm.text import blocks
from ratescope.llm.token_files import BYTE_LETTERS
from ratescope.llm.word_tokens import WordTable, built_once, separable_words
from ratescope.session import materialize

LANE = 128
HELD_PAIRS = 1 << 21
SENT_PAIRS = 1 << 22


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links ``i, j`` between two token lists over the same bytes, and whether both tokens end together.

    ``a_ends`` and ``b_ends`` are the ascending byte ends of all tokens, and ``starts`` the first
    byte of each stretch (0 first), where both lists have a boundary. Every stretch is a lane of the state vector,
    and each step yields one link for each lane that is not finished.
    """
    i, j = np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")
    last = np.r_[i[1:], len(a_ends)]
    while len(i):
        x, y = a_ends[i], b_ends[j]
        yield i, j, x == y
        i, j = i + (x <= y), j + (y <= x)
        open_ = i < last
        if not open_.all():
            i, j, last = i[open_], j[open_], last[open_]


def stretches(a_ends: np.ndarray, b_ends: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """First bytes of the documents, and of further stretches inside long ones.

    About every ``LANE`` tokens of a long document the next boundary that both lists share, if
    one is near, begins another stretch, so one long text doesn't keep its batch waiting.
    """
    marks = np.arange(LANE, len(a_ends) - 16, LANE)
    near = a_ends[marks[:, None] + np.arange(16)]
    at = np.minimum(np.searchsorted(b_ends, near), len(b_ends) - 1)
    shared = b_ends[at] == near
    found = near[np.arange(len(marks)), shared.argmax(1)][shared.any(1)]
    return np.union1d(documents, found[found < a_ends[-1]] if len(found) else found)


class TwoTokenizers:
    """Ids and byte lengths of words under a byte-level vocabulary A and a piece vocabulary B.

    Both read a word with a blank before it. B's pieces spell out the text with U+2581 for blanks, or
    name single bytes; where they don't give the text back, a word counts as not aligned.
    """

    def __init__(self, a_vocabulary: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        letters = {v: k for k, v in BYTE_LETTERS.items()}
        ranks = {t.translate(letters).encode("latin-1"): i for t, i in json.loads(a_vocabulary)["model"]["vocab"].items()}
        added = ranks.keys() & {t["content"].encode() for t in json.loads(a_vocabulary)["added_tokens"]}
        for token in added:  # their strings in a text are ordinary text
            del ranks[token]
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = [len(t) for t in ranks]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_length = np.array([len(p) for p in self.b_bytes], np.int64)
        self.spelled = spelled_ids(max(len(self.a_length), len(self.b_length)))
        self.table = WordTable(self.of_words)

    def of_words(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        out = []
        for word, b in zip(words, self.b.encode(words, num_threads=1), strict=True):
            whole = f" {word}"
            same = b"".join(map(self.b_bytes.__getitem__, b)) == whole.encode()
            out.append((array("I", self.a.encode_ordinary(whole)).tobytes(), array("I", b).tobytes()) if same else None)
        return out

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text under A and B; none if it is null, empty, or not the same bytes under both."""
        found = self.table(separable_words(text)) if text else [None]
        if None in found:
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        a, b = zip(*found, strict=True)
        return np.frombuffer(b"".join(a), "<u4"), np.frombuffer(b"".join(b), "<u4")


def spelled_ids(n: int) -> list[str]:
    """Every id below ``n`` with a comma, a bar and a semicolon behind it, in this order."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, spelled: list[str]) -> str:
    """``a1,a2|b1;a3|b2,b3``: ids of each group of tokens in order, given each token's group number."""
    a_at = np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)
    b_at = np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")
    places = np.zeros(len(a_ids) + len(b_ids), np.int64)
    places[a_at] = a_ids.astype(np.int64) * 3 + np.r_[a_group[1:] != a_group[:-1], True]
    places[b_at] = b_ids.astype(np.int64) * 3 + 2 * np.r_[b_group[1:] != b_group[:-1], True]
    return "".join(map(spelled.__getitem__, places.tolist()))[:-1]


def align_batch(a_ids: list[np.ndarray], b_ids: list[np.ndarray], a_length: np.ndarray, b_length: np.ndarray,
                spelled: list[str]) -> tuple[list[int], list[int], list[str], list[np.ndarray]]:
    """Groups, links, group texts and linked id pairs (``a * size of B + b``, sorted) of each document."""
    a_all, b_all = np.concatenate(a_ids), np.concatenate(b_ids)
    a_first, b_first = (np.r_[0, np.cumsum([len(i) for i in ids])] for ids in (a_ids, b_ids))
    if not len(a_all):
        n = len(a_ids)
        return [0] * n, [0] * n, [""] * n, [np.zeros(0, np.uint64)] * n
    a_ends, b_ends = np.cumsum(a_length[a_all]), np.cumsum(b_length[b_all])
    begins = np.unique(np.r_[0, a_ends][a_first[:-1]])
    steps = list(lockstep(a_ends, b_ends, stretches(a_ends, b_ends, begins[begins < a_ends[-1]])))
    i, j, cut = (np.concatenate(part) for part in zip(*steps, strict=True))
    a_cut, b_cut = np.zeros(len(a_all), np.int64), np.zeros(len(b_all), np.int64)
    a_cut[i[cut]] = b_cut[j[cut]] = 1
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    pairs = a_all[i].astype(np.uint64) * np.uint64(len(b_length)) + b_all[j]
    document = np.searchsorted(a_first, i, "right") - 1
    bits = np.uint64(int(pairs.max()).bit_length())
    pairs = np.sort(document.astype(np.uint64) << bits | pairs) & (np.uint64(1) << bits) - np.uint64(1)
    n_links = np.bincount(document, minlength=len(a_ids))
    texts, groups = [], []
    for a, b, c, d in zip(a_first[:-1], a_first[1:], b_first[:-1], b_first[1:], strict=True):
        groups.append(int(a_cut[a:b].sum()))
        texts.append(group_texts(a_all[a:b], b_all[c:d], a_group[a:b], b_group[c:d], spelled) if b > a else "")
    return groups, n_links.tolist(), texts, np.split(pairs, np.cumsum(n_links)[:-1])


def align_tokenizers(df: DataFrame, text: str = "text", keep: list[str] | None = None, a_vocabulary: str | None = None,
                     b_model: str | None = None, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Align the tokens of two tokenizers in every text.

    Returns a row for every input row: the columns ``keep`` (all but ``text`` by default) and

    * ``n_a, n_b, n_groups, n_links``: tokens of either tokenizer, groups between common boundaries, and linked pairs,
    * ``groups_sha256``: hash of the groups' ids as ``a1,a2|b1;a3|b2,b3``,
    * ``n_best``: links to the id of A that is most often linked with their id of B in the whole table, ties included,
    * ``count_sum``: how often the linked id pairs are linked in the whole table, summed over the links.

    Texts that are null, empty or don't read as the same bytes under both have zeros and an empty hash. Repeated
    rows count each time. Input columns named like a result are replaced by it.

    The table of linked id pairs is counted with sums inside each task first. While it has at most ``sent_pairs``
    rows it is sent to all tasks; a larger one is joined by id pair instead, with the same result.
    By default the vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    spark = df.sparkSession
    with open(a_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_file = file.read()
    with open(b_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        b_file = file.read()
    import sentencepiece

    b_size = sentencepiece.SentencePieceProcessor(model_proto=b_file).get_piece_size()
    shared = spark.sparkContext.broadcast({"a": a_file, "b": b_file})
    new = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    kept = [c for c in (df.columns if keep is None else keep) if c not in {text, *new, "n_best", "count_sum"}]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = built_once(shared, lambda files: TwoTokenizers(files["a"], files["b"]))
        for batch in blocks(batches):
            a_ids, b_ids = map(list, zip(*map(both, batch.column("text").to_pylist()), strict=True))
            groups, links, texts, pairs = align_batch(a_ids, b_ids, both.a_length, both.b_length, both.spelled)
            hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
            counts = [pa.array(c, pa.int64()) for c in ([len(i) for i in a_ids], [len(i) for i in b_ids], groups, links)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), *counts, pa.array(hashes), pa.array([_packed(p) for p in pairs], pa.binary())],
                ["kept", *new, "pairs"])

    # The kept columns travel as one, so that their names can't meet those used here.
    rows = df.select((F.struct(*(df[c] for c in kept)) if kept else F.lit(0)).alias("kept"), df[text].alias("text"))
    schema = T.StructType([rows.schema["kept"]] + [T.StructField(c, T.LongType()) for c in new[:4]] + [
        T.StructField("groups_sha256", T.StringType()), T.StructField("pairs", T.BinaryType())])
    aligned = materialize(rows.mapInArrow(align, schema), "alignment")
    counts = materialize(pair_counts(aligned, b_size), "pairs")
    found = _with_sent_counts(aligned, counts) if counts.count() <= sent_pairs else _with_joined_counts(aligned, counts)
    return found.select(*(F.col("kept")[c].alias(c) for c in kept), *new, "n_best", "count_sum")


def _packed(pairs: np.ndarray) -> bytes:
    """Sorted pairs as differences, the low bytes of all first, which compress well."""
    apart = np.diff(pairs, prepend=np.uint64(0))
    width = max(1, (int(apart.max()).bit_length() + 7) // 8) if len(apart) else 1
    return bytes([width]) + apart.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    apart = np.zeros((planes.shape[1], 8), np.uint8)
    apart[:, :data[0]] = planes.T
    return np.cumsum(apart.view("<u8")[:, 0], dtype=np.uint64)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best`` of every linked id pair; ``best``: no other pair with the same id of B has more links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("pair").aggregate([("count", "sum")]).rename_columns(["pair", "count"])

        for batch in batches:
            pairs, counts = np.unique(np.concatenate([_unpacked(p) for p in batch.column("pairs").to_pylist()]), return_counts=True)
            held.append(pa.table({"pair": pairs.view(np.int64), "count": counts}))
            if sum(map(len, held)) > HELD_PAIRS:
                held = [merged()]
                if len(held[0]) > HELD_PAIRS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.withColumn("b", F.col("pair") % b_size)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _with_sent_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow()
    pairs = table["pair"].to_numpy()
    order = np.argsort(pairs)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order].view(np.uint64), table["count"].to_numpy()[order], table["best"].to_numpy()[order]))
    kept = [c for c in aligned.columns if c != "pairs"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            n_best, total = [], []
            for pairs in batch.column("pairs").to_pylist():
                at = np.searchsorted(known, _unpacked(pairs))
                n_best.append(int(best[at].sum()))
                total.append(int(count[at].sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(n_best, pa.int64()), pa.array(total, pa.int64())],
                                             [*kept, "n_best", "count_sum"])

    schema = T.StructType([aligned.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")])
    return aligned.mapInArrow(add, schema)


def _with_joined_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, row, pairs in zip(*(batch.column(c).to_pylist() for c in ("file", "row", "pairs")), strict=True):
                found, n = np.unique(_unpacked(pairs), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(n), pa.string()), pa.array([row] * len(n), pa.int64()),
                                                  pa.array(found.view(np.int64)), pa.array(n)], ["file", "row", "pair", "n"])

    place = {"file": F.col("_metadata.file_name"), "row": F.col("_metadata.row_index")}
    rows = aligned.withColumns(place)
    sums = (rows.select("file", "row", "pairs").mapInArrow(spelled, "file string, row long, pair long, n long").join(counts, "pair")
            .groupBy("file", "row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                          F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return (rows.drop("pairs").join(sums, ["file", "row"], "left").drop("file", "row")
            .fillna(0, ["n_best", "count_sum"]))
