import hashlib
import os

import numpy as np

from ratescope.llm import fingerprints, queries


def test_edited_texts_end_with_the_start_of_the_next(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = sorted({(r.doc_id, r.text or "") for r in queries.table(spark, base, "documents").collect()})
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, base).collect()}
    assert len(got) == len({i for i, _ in rows}) == len(rows) and max(len(t) for _, t in rows) > 10_000
    for (doc, text), (after, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        cut = len(text) // 4
        edited = (text[:len(text) - cut] + following[:cut]).encode()
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert row.fingerprint == fingerprints.fingerprint(np.frombuffer(text.encode(), np.uint8))
        assert row.edited_fingerprint == fingerprints.fingerprint(np.frombuffer(edited, np.uint8))
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1 or text != following) and got[after]


def test_letters_of_several_bytes_are_cut_whole(spark):
    df = spark.createDataFrame([(1, "abcdefgh"), (2, "\u00e9\u4e2d\U0001f600 tail"), (3, None)], "doc_id long, text string")
    packed = fingerprints.packed_texts(df, "doc_id")
    found = {r.doc_id: r for r in fingerprints.tails_replaced(fingerprints.with_next(packed, "doc_id", ["fingerprint", "packed"], df), "doc_id").collect()}
    assert found[1].edited_sha256 == hashlib.sha256("abcdef\u00e9\u4e2d".encode()).hexdigest()
    assert found[3].n_chars == 0 and found[3].edited_sha256 == hashlib.sha256(b"").hexdigest()
