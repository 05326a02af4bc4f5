"""Proximity matches of benchmark items, whatever documents share a block of the index."""

import collections

import numpy as np
import pyarrow as pa
import pytest

from ratescope.llm import decontamination
from ratescope.llm.text import ALPHANUMERIC, words

ITEM = "the old pilot repaired a yellow lantern beside the quiet harbour hotel"
# Made-up documents: the item reworded, with one of its rare words missing or two, too far apart, and spread over two documents.
TEXTS = [
    "beside a quiet harbour the pilot repaired lantern that was yellow", "hotel", None, "",
    "pilot repaired yellow " + "a " * 40 + "lantern quiet harbour", "the old pilot repaired yellow", "lantern quiet harbour beside",
    "the the the a a a old old", "harbour hotel lantern pilot quiet repaired yellow beside old",
]


def _expected(docs, items, rare=6, missing=1, span=26):
    everywhere = collections.Counter(w for d in docs for w in (d or "").split())
    hashes = {w: int(words(pa.array([w]), ALPHANUMERIC)[0][0]) for w in everywhere}
    for doc in docs:
        have, near = (doc or "").split(), []
        for name, text in items:
            terms = set(text.split())
            chosen = sorted((t for t in terms if t in everywhere), key=lambda t: (everywhere[t], hashes[t]))[:rare]
            needed = rare - missing if len(terms) >= rare else len(terms)
            first = chosen[:len(chosen) - needed + 1] if len(chosen) >= needed else []
            if any(w in first and len(set(chosen) & set(have[max(0, i - span):i + span + 1])) >= needed for i, w in enumerate(have)):
                near.append(name)
        yield near


@pytest.mark.parametrize("size", [1, 40, 1 << 21])
def test_near_matches_equal_brute_force_for_any_blocks(spark, monkeypatch, size):
    rng = np.random.default_rng(4)
    terms = ITEM.split() + ["and", "or"]
    docs = TEXTS + [" ".join(rng.choice(terms, 30)) for _ in range(20)] + [" ".join(rng.choice(terms[:4], 9)) for _ in range(20)]
    items = [("long", ITEM), ("short", "quiet hotel"), ("absent", "never seen quiet hotel")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
    index = decontamination.build_index(df)
    got = {r.key: r.near for r in decontamination.search_index(index, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert [got[i] for i in range(len(docs))] == list(_expected(docs, items))
    assert got[0] == ["long"] and not got[4] and not got[5] and not got[6]


def test_items_searched_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "QUERY_BYTES", 10)
    df = spark.createDataFrame([(1, ITEM), (2, "quiet hotel")], "doc_id long, text string")
    items = spark.createDataFrame([("a", ITEM), ("b", "quiet hotel"), ("c", None)], "item_id string, text string")
    found = decontamination.search_index(decontamination.build_index(df), items).collect()
    assert {r.key: ({s.item for s in r.exact}, set(r.near)) for r in found} == {1: ({"a"}, {"a", "b"}), 2: ({"b"}, {"b"})}
