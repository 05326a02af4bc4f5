"""Token files, tokenizer alignment and hard negatives against plain Python, with odd rows.

All texts and vectors here are made up for the tests.
"""

import collections
import hashlib
import json
import os
import random
import time
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from ratescope.llm import alignment, hard_negatives, queries, token_files
from ratescope.llm.elias_fano import EliasFano

TEXTS = [None, "", " ", "one two, one!", "  a  b \n\t c ", "a\n \tb", "▁literal", "<s> <|endoftext|> it's É́ 中文😀 \x00\x1c x", "x " * 3000,
         "LAŽNA Straße 2² ½ ΑΣ İ", "one two, one!"] + [" ".join(f"word{i * j % 97}" for j in range(40)) for i in range(20)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(5 * i - 20, t, 1, 2) for i, t in enumerate(TEXTS)] + [(None, "no id", 1, 2), (0, "same id", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, pairs int, kept int").repartition(3)


@pytest.mark.parametrize(("n", "most"), [(0, 1), (1, 2**40), (1000, 10), (5000, 10**7), (700, 2**63), (3, 0)])
def test_elias_fano_gives_back_every_value(n, most):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, most, n, np.uint64, endpoint=True))
    values[n // 2:] += np.uint64(most // 7)  # a long gap
    values.sort()
    data = EliasFano.of(values).to_bytes()
    read, size = EliasFano.from_bytes(data + b"more")
    assert size == len(data) and (read[np.arange(n)] == values).all()
    if n:
        some = rng.integers(0, n, 50)
        assert (read[some] == values[some]).all() and read[n - 1] == values[-1]
        assert 8 * len(data) <= n * (3.5 + max(0, np.log2(float(values[-1]) / n + 1))) + 800
    with pytest.raises(IndexError):
        read[n]


def test_token_files_hold_the_ids_of_the_library_in_key_order(spark, documents, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 100)
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = token_files.write_token_files(documents)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in documents.collect()), key=lambda k: (k is not None, k))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    expect = collections.Counter((r.doc_id, tuple(coder.encode(r.text or "", add_special_tokens=False).ids) + (1,)) for r in documents.collect())
    assert collections.Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == expect
    assert token_files.read_token_files(spark, token_files.write_token_files(documents.limit(0))).count() == 0


def test_latin_text_is_cut_like_the_library_cuts_it():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    coder, encode, rng = Tokenizer.from_str(vocabulary), token_files.text_coder(vocabulary, 4), random.Random(3)
    odd = ["a", "B", "é", "É", "ß", "İ", "Σ", "ı", "'", "s", "'LL", "1", "²", "½", "́", "\u0085", "\x1c", "\xa0", " ", "中", "<|endoftext|>", "<|", "\n", "\t", "Ǆ", "\xad"]
    for _ in range(3000):
        text = "".join(rng.choice(odd) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == coder.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_latin_character_is_cut_like_the_pattern_says():
    text = "".join(f"x{chr(i)}'s{chr(i)}{chr(i)} 7{chr(i)}! " for i in range(0x250) if token_files._PLAIN.fullmatch(chr(i))).lower()
    for pattern in (r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", r" ?\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]+|\s+"):
        assert token_files.latin_pattern(pattern).findall(text) == regex.findall(pattern, text)


def test_known_words_take_less_time_than_a_cut_by_properties():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encode, text = token_files.text_coder(vocabulary, 2), "These words, made up for the test, come again. " * 5000
    cut = regex.compile(json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def least(run):
        times = []
        for _ in range(7):
            began = time.process_time()
            run()
            times.append(time.process_time() - began)
        return min(times)

    assert least(lambda: encode([text])) < least(lambda: cut.findall(text.lower()))


def test_alignment_equals_a_walk_over_each_text(documents):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = {v: k for k, v in token_files.BYTE_LETTERS.items()}

    def walk(text):
        if not text:
            return (0, 0, 0, 0, ""), []
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        a_bytes = [a.id_to_token(i).translate(letters).encode("latin-1") for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return (0, 0, 0, 0, ""), []
        ranges = [[(sum(map(len, part[:i])), sum(map(len, part[:i + 1]))) for i in range(len(part))] for part in (a_bytes, b_bytes)]
        links = [(i, j) for i, (p, q) in zip(a_ids, ranges[0], strict=True) for j, (r, s) in zip(b_ids, ranges[1], strict=True) if p < s and r < q]
        cuts = sorted({q for _, q in ranges[0]} & {q for _, q in ranges[1]})
        groups = ["|".join(",".join(str(i) for i, (_, q) in zip(ids, part, strict=True) if low < q <= high)
                           for ids, part in ((a_ids, ranges[0]), (b_ids, ranges[1]))) for low, high in zip([0, *cuts], cuts)]
        return (len(a_ids), len(b_ids), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()), links

    documents = documents.where("text is null or length(text) < 1000")
    walked = [(r.doc_id, *walk(r.text)) for r in documents.collect()]
    counts = collections.Counter(link for _, _, links in walked for link in links)
    most = collections.Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    expect = collections.Counter((i, *sizes, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for i, sizes, links in walked)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    for sent in (alignment.SENT_PAIRS, 0):  # counts sent to all tasks, then joined
        got = alignment.align_tokenizers(documents, sent_pairs=sent)
        assert {"pairs", "kept"} <= set(got.columns)
        assert collections.Counter(map(tuple, got.select(columns).collect())) == expect
        assert alignment.align_tokenizers(documents.limit(0), sent_pairs=sent).count() == 0


def test_long_texts_are_walked_in_stretches():
    rng = np.random.default_rng(4)
    a, b = (np.unique(np.r_[rng.integers(1, 9000, 4000), 9000]) for _ in range(2))
    starts = alignment.stretches(a, b, np.array([0]))
    steps = list(alignment.lockstep(a, b, starts))
    got = {(int(i), int(j)) for x, y, _ in steps for i, j in zip(x, y, strict=True)}
    assert len(starts) > 10 and len(steps) < 800
    low_a, low_b = np.r_[0, a[:-1]], np.r_[0, b[:-1]]
    assert got == {(i, int(j)) for i in range(len(a)) for j in np.flatnonzero((low_a[i] < b) & (low_b < a[i]))}


def plain_negatives(rows, chosen, low=50, high=95):
    rows = sorted({(i, lb, tuple(int(np.floor(256 * c)) for c in v)) for i, lb, v in rows
                   if None not in (i, lb, v) and all(c is not None and np.isfinite(c) for c in v)})
    out = set()
    for i, label, v in rows:
        if chosen(i):
            scored = sorted((-sum(p * q for p, q in zip(v, w)), j, lb) for j, lb, w in rows if j != i)
            for p, j, _ in [s for s in scored if s[2] == label][:5]:
                inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                out |= {(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(inside)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_GROUP_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "VISITED_ROWS", 8)
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(0, 4)), (middle[i % 4] + rng.normal(size=6) * 0.7).tolist()) for i in range(300)]
    rows += [(i, i % 3, middle[0].tolist()) for i in range(300, 400)]  # a common vector under several labels
    rows += [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [None] * 6), (403, 1, [float("nan")] * 6), (None, 1, [1.0] * 6),
             (404, 1, [float("inf")] * 6), (405, 2, []), (406, 2, [1.0]), (410, 77, [0.5] * 6), rows[0], rows[10]]
    df = spark.createDataFrame([(*r, "x", True) for r in rows], "vec_id long, label int, embedding array<double>, id string, anchor boolean")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(got) > 300 and len(set(got)) == len(got)
    assert set(map(tuple, got)) == plain_negatives(rows, lambda i: i % 5 == 0)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_digest_columns_of_the_named_jobs(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, base, "documents").collect()}
    shards = queries.document_shards(spark, base).collect()
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id].encode()) + 1 for r in shards)
    scored = queries.text_likelihood(spark, base).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in scored)
