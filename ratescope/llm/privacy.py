"""Personal data: identifiers found by form, and terms that give them away.

E-mail and network addresses, card and telephone numbers are found by their form. Terms
near them are then weighed by information theory: a term discloses an identifier to the
degree that seeing the term makes the identifier expected, measured as their pointwise
mutual information over the information of the identifier itself. Terms beyond a
threshold are personal data wherever they occur.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.llm.text import ALPHANUMERIC, blocks, words
from ratescope.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: What a span of each kind is generalised to.
GENERAL = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
SPANS = "array<struct<kind:string,start:long,end:long>>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """Start, order of kind and end (code points) of identifiers, sorted; kinds may overlap each other."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            done = match.end()
        at = text.find("@", max(done, at + 1))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def term_hashes(terms: list[str]) -> np.ndarray:
    return words(pa.array(terms, pa.string()), ALPHANUMERIC)[0]


def mentions(df: DataFrame, text: str, reach: int) -> DataFrame:
    """``entity, term, context, texts``: the terms within ``reach`` words of every identifier.

    ``context`` hashes these words, so copies of a passage share one. ``texts`` adds up, over the
    contexts of a pair, to the number of texts that have it; a row without a term counts
    the texts with the identifier itself.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for value in frame[text]:
                value = value or ""
                spans, seen = identifiers(value), {}
                for start, _, end in spans:
                    sides = value[max(0, start - 40 * reach):start], value[end:end + 40 * reach]
                    near = [m[0].translate(_LOWER) for m in list(_WORD.finditer(sides[0]))[-reach:] + list(_WORD.finditer(sides[1]))[:reach]]
                    context = hash_text(" ".join(near))
                    entity = hash_text(re.sub(r"[ ().-]", "", value[start:end]).translate(_LOWER))
                    for term in {*near, None}:
                        seen.setdefault((entity, term), set()).add(context if term else 0)
                rows += [(*pair, context, int(i == 0)) for pair, contexts in seen.items() for i, context in enumerate(contexts)]
            yield pd.DataFrame(rows, columns=["entity", "term", "context", "texts"])

    return (df.select(text).mapInPandas(find, "entity long, term string, context long, texts long")
            .groupBy("entity", "term", "context").agg(F.sum("texts").alias("texts")))


def hash_text(value: str) -> int:
    """Stable 64-bit hash of a short text."""
    return int(np.frombuffer(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), np.int64)[0])


def term_frequency(df: DataFrame, text: str, terms: DataFrame, block: int = 1 << 20) -> DataFrame:
    """``term, rows``: how many texts hold each term, counted over all rows, a block of terms at a time."""
    found, names = [], []
    stored = terms.sparkSession.sparkContext

    def counted(names: list[str]) -> DataFrame:
        hashes = term_hashes(names)
        order = np.argsort(hashes)
        shared = stored.broadcast((hashes[order], [names[i] for i in order]))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, names = shared.value
            total = np.zeros(len(wanted), np.int64)
            for batch in blocks(batches, text):
                hashes, rows = words(batch.column(text), ALPHANUMERIC)
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = np.flatnonzero(wanted[at] == hashes)
                row = np.searchsorted(rows, hit, "right") - 1
                total += np.bincount(np.unique(row * len(wanted) + at[hit]) % len(wanted), minlength=len(wanted))
            full = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in full], pa.string()), pa.array(total[full])], ["term", "rows"])

        return df.select(text).mapInArrow(count, "term string, rows long")

    for row in terms.toLocalIterator():
        names.append(row[0])
        if len(names) == block:
            found.append(counted(names))
            names = []
    if names or not found:
        found.append(counted(names or ["\x80"]))
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionAll(more)
    return counts.groupBy("term").agg(F.sum("rows").alias("rows"))


def disclosing_terms(df: DataFrame, text: str = "text", threshold: float = 0.9, support: int = 3, reach: int = 8) -> DataFrame:
    """``term, disclosure``: terms that reveal an identifier, measured over the whole corpus.

    With p(e) the share of texts that hold identifier e and p(e|t) that among texts with term t,
    the disclosure is log(p(e|t) / p(e)) / -log p(e): 1 if the term always comes with the
    identifier, 0 if it says nothing. All shares count every text, copies too. A pair counts
    only with ``support`` different contexts.
    """
    near = materialize(mentions(df, text, reach), "mentions")
    pairs = near.where("term is not null").groupBy("entity", "term").agg(
        F.count("*").alias("contexts"), F.sum("texts").alias("together")).where(F.col("contexts") >= support).drop("contexts")
    pairs = materialize(pairs, "pairs")
    total = df.count()
    each = near.where("term is null").select("entity", F.col("texts").alias("holders"))
    rows = term_frequency(df, text, pairs.select("term").distinct())
    share = F.least(F.lit(1.0), F.col("together") / F.greatest("rows", "together"))
    entity = F.least(F.lit(0.5), F.col("holders") / max(2, total))
    return (pairs.join(each, "entity").join(rows, "term")
            .groupBy("term").agg(F.max(F.log(share / entity) / -F.log(entity)).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def find_personal_data(df: DataFrame, terms: DataFrame, text: str = "text", spans: str = "spans",
                       keep: list[str] | None = None, block: int = 1 << 20) -> DataFrame:
    """Add ``spans`` (kind, start, end in code points, end exclusive) of identifiers and disclosing terms.

    They are sorted by start, then kind. Terms inside an identifier aren't marked again. Null
    and empty texts have none. Terms go to the tasks a block at a time.
    """
    keep = [c for c in df.columns if c != spans] if keep is None else keep
    context = df.sparkSession.sparkContext

    def marked(df: DataFrame, names: list[str], first: bool, last: bool) -> DataFrame:
        shared = context.broadcast((np.sort(term_hashes(names)), set(names)))
        held = keep if last else list(dict.fromkeys([*keep, text]))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, names = shared.value
            for batch in blocks(batches, text):
                hashes, rows = words(batch.column(text), ALPHANUMERIC)
                has = np.zeros(batch.num_rows, bool)
                if len(wanted) and len(hashes):
                    hit = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
                    has[np.searchsorted(rows, np.flatnonzero(hit), "right") - 1] = True
                found = []
                for i, value in enumerate(batch.column(text).to_pylist()):
                    value = value or ""
                    if first:
                        own = identifiers(value)
                    else:
                        own = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in batch.column("_spans")[i].as_py()]
                    if has[i]:
                        taken = [(s, e) for s, kind, e in own if kind < 4]
                        own += [(m.start(), 4, m.end()) for m in _WORD.finditer(value) if m[0].translate(_LOWER) in names
                                and not any(s < m.end() and m.start() < e for s, e in taken)]
                    found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(own)])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in held), pa.array(found, kind)],
                                                 [*held, spans if last else "_spans"])

        source = df.select(*dict.fromkeys([*keep, text, *(["_spans"] if not first else [])]))
        schema = df.select(*held, F.lit(None).cast(SPANS).alias(spans if last else "_spans")).schema
        return source.mapInArrow(mark, schema)

    names, first = [], True
    for row in terms.select("term").toLocalIterator():
        if len(names) == block:
            df, names, first = marked(df, names, first, False), [], False
        names.append(row[0])
    return marked(df, names, first, True)


def redacted(text, spans):
    """Column: the text with each span replaced by the general name of its kind; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("upto"))
    names = F.create_map(*(F.lit(x) for pair in GENERAL.items() for x in pair))

    def step(done, span):
        return F.when(span["start"] < done["upto"], F.struct(
            done["out"].alias("out"), F.greatest(done["upto"], span["end"]).alias("upto"))).otherwise(F.struct(
                F.concat(done["out"], F.substring(text, (done["upto"] + 1).cast("int"), (span["start"] - done["upto"]).cast("int")),
                         names[span["kind"]]).alias("out"), span["end"].alias("upto")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, (done["upto"] + 1).cast("int"), F.lit(2**31 - 1)))))
