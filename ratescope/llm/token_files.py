"""Binary token files: documents as one long array of ids with compact boundaries.

A folder of token files holds a corpus in the order of its keys. Each file in ``segments`` is

* 128 bytes of JSON: ``part, before, docs, ids, width, nulls, first`` and blanks,
* the ids of its documents without gaps, little-endian, ``width`` bytes each, from byte 128 on,
  so that a training job can map them as one array,
* the documents' ends in that array and their keys less ``first``, both as ``EliasFano``.

Files of one ``part`` follow each other; ``before`` counts the ids of the part before a file, and the
table ``parts`` has the ids before each part. Spark's own writer commits the files, so lost
executors leave none behind, and any storage that Spark reaches can hold them. (It names them
``.txt`` and ends each with a line feed, which belongs to nothing.)
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratescope.llm.elias_fano import EliasFano
from ratescope.llm.text import blocks
from ratescope.llm.word_tokens import WordTable, built_once
from ratescope.session import work_dir

HEAD = 128
#: Text in which lower case and the classes of characters are settled, and which spells no added token.
_PLAIN = re.compile("[\t\n !-;=-~\u00a1-\u024f]*")
#: How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}
SEGMENT_IDS, SEGMENT_DOCS = 1 << 22, 1 << 20
#: A class of characters in square brackets, or a property such as ``\p{L}`` outside of them.
_CLASS, _PROPERTY = r"\[(?:\\.|[^]\\])+\]|\\[pP]\{\w+\}", r"\\[pP]\{\w+\}"
_HEAD_FIELDS = "part int, before long, docs long, ids long, width int, nulls long, first long"


def segment_bytes(part: int, before: int, keys: list[int | None], lengths: np.ndarray, ids: bytes, width: int) -> bytes:
    """One token file: ascending ``keys`` (nulls first), the number of ids of each, and all ids."""
    known = np.array([k for k in keys if k is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    head = json.dumps({"part": part, "before": before, "docs": len(keys), "ids": len(ids) // width, "width": width,
                       "nulls": len(keys) - len(known), "first": first}, separators=(",", ":"))
    apart = known.view(np.uint64) - np.int64(first).view(np.uint64)
    return b"".join((head.encode().ljust(HEAD), ids, EliasFano.of(np.cumsum(lengths)).to_bytes(), EliasFano.of(apart).to_bytes()))


class Segment:
    """A token file in memory or mapped: its documents can be looked up in any order."""

    def __init__(self, data: memoryview | bytes):
        self.head = json.loads(bytes(data[:HEAD]))
        n, width = self.head["ids"], self.head["width"]
        self.ids = np.frombuffer(data, f"<u{width}", n, HEAD)
        at = HEAD + n * width
        self.ends, size = EliasFano.from_bytes(data[at:])
        self.keys, _ = EliasFano.from_bytes(data[at + size:])

    def bounds(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the documents number ``docs`` begin and end in the ids."""
        starts = np.zeros(len(docs), np.int64)
        starts[docs > 0] = self.ends[docs[docs > 0] - 1]
        return starts, self.ends[docs].astype(np.int64)

    def keys_of(self, docs: np.ndarray) -> pa.Array:
        nulls = self.head["nulls"]
        found = np.zeros(len(docs), np.uint64)
        found[docs >= nulls] = self.keys[docs[docs >= nulls] - nulls]
        return pa.array((found + np.int64(self.head["first"]).view(np.uint64)).view(np.int64), mask=docs < nulls)


def latin_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for lower-cased Latin text, with the characters of each property such as ``\\p{L}`` written out.

    Python's own regular expressions have no properties, but cut text in less than half the time.
    """
    known = "".join(sorted({c for i in range(0x250) for c in chr(i) + chr(i).lower()}))

    def members(found: re.Match) -> str:
        return "".join(map(re.escape, regex.findall(found[0], known)))

    return re.compile(re.sub(_CLASS, lambda m: re.sub(_PROPERTY, members, m[0] if m[0][0] == "[" else f"[{m[0]}]"), pattern))


def text_coder(vocabulary: str, width: int) -> Callable[[list[str | None]], list[bytes]]:
    """A function that gives the ids of each text, as ``width`` bytes each.

    ``vocabulary`` is a tokenizer file that lower-cases, cuts words by a pattern and drops white space. Latin text is
    cut here by the same pattern, and the library's model meets each distinct piece once. In
    other texts, each distinct word takes the library's full path, which is several times slower.
    """
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(vocabulary)
    cut = latin_pattern(json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    kind, model = {2: "H", 4: "I"}[width], coder.model

    def of_pieces(pieces: list[str]) -> list[bytes]:
        shown = (p if p.isascii() else p.encode().decode("latin-1").translate(BYTE_LETTERS) for p in pieces)
        return [array(kind, [t.id for t in model.tokenize(p)]).tobytes() for p in shown]

    pieces = WordTable(of_pieces)
    words = WordTable(lambda new: [array(kind, e.ids).tobytes() for e in coder.encode_batch_fast(new, add_special_tokens=False)])

    def encode(texts: list[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            text = text or ""
            if _PLAIN.fullmatch(text):
                out.append(b"".join(pieces(cut.findall(text.lower()))))
            else:
                out.append(b"".join(words(text.replace("\n", " ").split(" "))))
        return out

    return encode


def write_token_files(df: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text",
                      vocabulary: str | None = None, end: int = 1) -> str:
    """Encode every text and write the token files of the corpus; returns their folder.

    ``path`` must not exist yet; by default it is a fresh folder under the checkpoint storage.
    ``vocabulary`` is a tokenizer file that drops white space, by default ``word_bpe_49k.json`` in the folder
    named by the environment variable TOKENIZER_DIR. Every document ends with the id ``end``; a null
    or empty text is that id alone. Documents are stored by ascending whole-number ``key``, null keys first.
    Repeated keys stay apart in their input order, so one key may hold any share of the rows.
    """
    spark = df.sparkSession
    path = path or work_dir(spark, "token-files")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    told = json.loads(vocabulary)
    width = 2 if max(end, *told["model"]["vocab"].values(), *(t["id"] for t in told["added_tokens"])) < 1 << 16 else 4
    shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given each core a task already
        from pyspark import TaskContext

        encode = built_once(shared, lambda files: text_coder(files["vocabulary"], width))
        last = end.to_bytes(width, "little")
        part, before, filled = TaskContext.get().partitionId(), 0, 0
        keys, texts = [], []

        def segment() -> pa.RecordBatch:
            lengths = np.array([len(t) // width for t in texts])
            made = segment_bytes(part, before, keys, lengths, b"".join(texts), width)
            return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["segment"])

        for batch in blocks(batches, "text"):
            for k, ids in zip(batch.column("key").to_pylist(), encode(batch.column("text").to_pylist()), strict=True):
                keys.append(k)
                texts.append(ids + last)
                filled += len(texts[-1]) // width
                if filled >= SEGMENT_IDS or len(keys) >= SEGMENT_DOCS:
                    yield segment()
                    before, filled = before + filled, 0
                    keys, texts = [], []
        if keys:
            yield segment()

    order = ["key", "row"]
    (df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")
     .mapInArrow(write, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(f"{path}/segments"))
    heads = _segments(spark, path).select(
        F.from_json(F.substring("content", 1, HEAD).cast("string"), _HEAD_FIELDS).alias("head")).select("head.*")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, as many as the write had tasks, whatever the number of documents.
    (heads.groupBy("part").agg(F.sum("ids").alias("ids")).coalesce(1)
     .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"), "ids").write.parquet(f"{path}/parts"))
    return path


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/segments").where("length > 0")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of the token files in ``path``: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    parts = {r["part"]: r["start"] for r in spark.read.parquet(f"{path}/parts").collect()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                segment = Segment(memoryview(content.as_buffer()))
                base = parts[segment.head["part"]] + segment.head["before"]
                for at in range(0, segment.head["docs"], 1024):
                    docs = np.arange(at, min(at + 1024, segment.head["docs"]))
                    starts, ends = segment.bounds(docs)
                    ids = [segment.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [segment.keys_of(docs), pa.array(starts + base), pa.array(ends - starts), pa.array(ids, pa.binary())],
                        ["key", "start", "n_tokens", "ids"])

    return (_segments(spark, path).select("content")
            .mapInArrow(read, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", key))
