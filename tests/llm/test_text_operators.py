"""Text operators against brute force, round trips and held-out rows, with odd rows throughout.

All texts, addresses, numbers and insults here are made up for the tests.
"""

import collections
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratescope.llm import (decontamination, fingerprints, html_extraction, language_model, near_duplicates, packing, privacy, quality,
                           sharding, toxicity)
from ratescope.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, score string, spans string, key string"
SYLLABLES = "ka lo mi ren tu sa vel or".split()


def sentence(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: null and repeated ids, null, empty, blank, tiny and long texts, copies and near copies."""
    rng = np.random.default_rng(0)
    base = sentence(rng, 120)
    words = base.split()
    rows = [(None, "no id"), (None, None), (1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "one two"), (4, "one two"),
            (6, "ÄÖ one, two. " * 3), (7, sentence(rng, 30_000)), (8, base), (9, base.upper()), (10, base)]
    for i in range(11, 40):
        changed = list(words)
        for at in rng.integers(0, 120, rng.integers(1, 6)):
            changed[at] = "edited"
        rows.append((i, " ".join(changed)))
    return rows + [(i, sentence(rng, int(rng.integers(5, 80)))) for i in range(40, 60)]


@pytest.fixture(scope="module")
def corpus(spark, texts):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_number_rows_and_grow_only_into_the_new_one(spark, corpus, empty):
    many = spark.range(20_000).withColumnRenamed("id", "doc_id")
    got = sharding.shard_records(many, "doc_id", [1.0, 1.0, 2.0], {"again": F.col("doc_id")}).toPandas()
    assert (got.shard == 2).mean() == pytest.approx(0.5, abs=0.02)
    assert set(got[got.shard != got.grown_shard].grown_shard) == {3}
    for frame in (got, sharding.shard_records(corpus, "doc_id", [1.0] * 3, {}).toPandas()):
        for _, part in frame.groupby("shard"):
            assert sorted(part.slot) == list(range(len(part)))
    assert sharding.shard_records(empty, "doc_id", [1.0], {}).count() == 0


def test_near_duplicates_equal_brute_force(corpus, empty, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [(i, shingles(t)) for i, t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    ids = collections.defaultdict(list)
    for (i, _), g in zip(sets, group, strict=True):
        ids[g].append(i)
    least = {g: min((i for i in v if i is not None), default=None) for g, v in ids.items()}
    expect = collections.Counter((i, len(s), least[g] if s else i, i == (least[g] if s else i)) for (i, s), g in zip(sets, group, strict=True))
    assert collections.Counter(map(tuple, near_duplicate_groups(corpus, percent=85).collect())) == expect
    assert near_duplicate_groups(empty).count() == 0


def test_short_near_copies_are_linked(spark):
    rows = []
    for i in range(0, 600, 2):
        words = [f"w{i}x{j}" for j in range(11)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:10]))]  # 6 of 7 shingles in common
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(600)}


def test_links_within_a_family_of_almost_similar_texts(spark, monkeypatch):
    """Letters of one form, four words changed in each: 82 to 84 percent similar, 86 where two share a changed word."""
    monkeypatch.setattr(near_duplicates, "BUCKET", 64)
    rows = []
    for doc in range(169):
        a, b = divmod(doc, 13)
        letter = [f"form{i}" for i in range(404)]
        for g in range(4):  # two letters have at most one changed place in common
            letter[6 + 6 * (13 * g + (a + b * g) % 13)] = f"own{doc}" if g else f"both{a}x{b // 2}"
        rows.append((doc, " ".join(letter)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 13 % 2 for d in range(169)}


def test_a_cell_passes_on_fewer_links_than_it_has_members(spark):
    """Two groups of 150 sets, in which every pair is alike, and one set that is like none."""
    sets = [np.array([*range(1 + 100 * g, 20 + 100 * g), 1000 + i], np.uint64) for i, g in enumerate([0] * 150 + [1] * 150 + [2])]
    cells = spark.createDataFrame([(7, i, i, len(s), bytearray(s.tobytes())) for i, s in enumerate(sets)],
                                  "cell long, node long, part long, n long, data binary")
    links = near_duplicates.spanning_links(cells, near_duplicates.similar_sets(85))
    assert links.count() == 298
    parts = collections.Counter(r.part for r in near_duplicates.components(links).collect())
    assert parts == {0: 149, 150: 149}


def test_links_of_a_cell_lead_to_its_smallest_member(spark):
    """Each of five sets is only like the next one."""
    cells = spark.createDataFrame([(7, i, 40, bytearray(np.arange(3 * i, 3 * i + 40, dtype=np.uint64).tobytes())) for i in range(5)],
                                  "cell long, part long, n long, data binary")
    links = near_duplicates.spanning_links(cells, near_duplicates.similar_sets(85))
    assert sorted(map(tuple, links.collect())) == [(0, i) for i in range(1, 5)]


def test_chains_of_links_are_joined_with_few_shuffles(spark, monkeypatch):
    shuffles, store = [], near_duplicates.materialize

    def counted(df, name):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return store(df, name)

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    order = np.random.default_rng(1).permutation(200).tolist()
    chain = [(a, b) for i, (a, b) in enumerate(zip(order[:-1], order[1:], strict=True)) if i != 99]
    got = near_duplicates.components(spark.createDataFrame(chain + [(b, a) for a, b in chain] + [(3, 3)], "x long, y long")).collect()
    assert sorted(map(tuple, got)) == sorted((i, min(half)) for half in (order[:100], order[100:]) for i in half if i != min(half))
    assert max(shuffles) <= 2 and len(shuffles) <= 10


def test_phrase_search_equals_brute_force(spark, corpus, empty, texts):
    def words(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    items = [("a", " ".join(texts[10][1].split()[20:50])), ("b", "One, TWO"), ("c", ""), ("d", None), ("e", "never seen here"),
             ("f", " ".join(texts[9][1].split()[29_980:]))]
    found = decontamination.search_index(decontamination.build_index(corpus), spark.createDataFrame(items, "item_id string, text string"))
    got = collections.Counter((r.key, r.n_words, r.n_hit, tuple(sorted({s.item for s in r.exact})))
                              for r in found.withColumn("n_hit", decontamination.words_hit()).collect())
    expect = collections.Counter()
    for doc, text in texts:
        have, hit, items_hit = words(text), set(), set()
        for item, phrase in items:
            want = words(phrase)
            size = min(13, len(want))
            windows = {tuple(want[i:i + size]) for i in range(len(want) - size + 1)} if size else set()
            for i in range(len(have) - size + 1):
                if tuple(have[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items_hit.add(item)
        expect[doc, len(have), len(hit), tuple(sorted(items_hit))] += 1
    assert got == expect
    assert "a" in {i for r in found.where("key = 8").collect() for i in r.near}
    assert decontamination.search_index(decontamination.build_index(empty), empty.select(F.col("key").alias("item_id"), "text")).count() == 0


def test_language_model_equals_the_formula(spark, corpus, empty):
    train = ["a b a b c", "a b d", "c a b", "b c d a", None, "d"]
    seqs = [["<s>", *(t or "").split(), "</s>"] for t in train]
    pairs = collections.Counter(p for s in seqs for p in zip(s[:-1], s[1:], strict=True))
    left = collections.Counter(w for _, w in pairs)

    def discount(counts):
        n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        return [0, *language_model.discounts(np.array(n))[1:]]

    d2, d1 = discount(pairs), discount(left)

    def p(v, w):
        low = (left[w] - d1[min(3, left[w])] + sum(d1[min(3, c)] for c in left.values()) / (len(left) + 1)) / len(pairs)
        after = {k: c for k, c in pairs.items() if k[0] == v}
        total = sum(after.values())
        if not total:
            return low
        return (pairs[v, w] - d2[min(3, pairs[v, w])] + sum(d2[min(3, c)] for c in after.values()) * low) / total

    model = language_model.count_model(spark.createDataFrame([(t,) for t in train], "text string"))
    for v in "abcd":
        assert sum(p(v, w) for w in [*left, "unknown"]) == pytest.approx(1)
    asked = ["a b c", "unknown a", "", "d d"]
    got = language_model.score_texts(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    for row in got:
        s = ["<s>", *row.text.split(), "</s>"]
        assert row.score == pytest.approx(sum(math.log10(p(*q)) for q in zip(s[:-1], s[1:], strict=True)))
    odd = language_model.score_texts(corpus, language_model.count_model(corpus))
    assert odd.count() == corpus.count() and odd.where("isnan(score) or score > 0").count() == 0
    blank = language_model.count_model(empty)
    assert language_model.score_texts(corpus, blank).where("isnan(score) or n_known > 0").count() == 0


def test_identifiers_and_terms_that_disclose_them(spark, corpus, empty):
    text = "mail jo.d@x.example.com, 4111 1111 1111 1111 or +1 (202) 555-0143 from 10.0.0.255; not 10.0.0.256, a@b or 4111 1111 1111 1112"
    assert [(text[s:e], privacy.KINDS[k]) for s, k, e in privacy.identifiers(text)] == [
        ("jo.d@x.example.com", "email"), ("4111 1111 1111 1111", "card"), ("+1 (202) 555-0143", "phone"), ("10.0.0.255", "ip")]
    assert privacy.identifiers("a@b.c_d@e.f") == [(0, 0, 5), (5, 0, 11)]
    rng = np.random.default_rng(1)
    rows = [f"{sentence(rng, 9)} zorblax writes as zb@mail.example.org {sentence(rng, 9)}" for _ in range(6)]
    rows += [sentence(rng, 40) for _ in range(300)] + ["Only Zorblax, no address"]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    terms = privacy.disclosing_terms(df)
    assert "zorblax" in {r.term for r in terms.collect()} and not {"ka", "lo"} & {r.term for r in terms.collect()}
    found = privacy.find_personal_data(df, terms).where("text like 'Only%'").select(privacy.redacted(F.col("text"), F.col("spans")))
    assert found.first()[0] == "Only [TERM], no address"
    for odd in (corpus, empty):
        assert privacy.find_personal_data(odd, privacy.disclosing_terms(odd)).count() == odd.count()


def test_copied_texts_keep_terms_that_disclose(spark):
    rng = np.random.default_rng(7)
    rows = [f"{sentence(rng, 9)} zorblax writes as zb@mail.example.org {sentence(rng, 9)}" for _ in range(6)] * 10
    rows += [sentence(rng, 40) for _ in range(300)]
    found = {r.term: r.disclosure for r in privacy.disclosing_terms(spark.createDataFrame([(t,) for t in rows], "text string")).collect()}
    assert found["zorblax"] == pytest.approx(1) and not {"ka", "lo"} & set(found)


def test_toxicity_finds_disguised_insults_in_held_out_texts(spark, corpus, empty):
    rng = np.random.default_rng(2)
    bad = [f"{sentence(rng, 40)}. You {rng.choice(['wazzpigg', 'grumblefex'])} {sentence(rng, 10)}." for _ in range(150)]
    clean = [sentence(rng, 60) for _ in range(300)]
    df = spark.createDataFrame([(t, 1) for t in bad[:100]] + [(t, 0) for t in clean[:200]] + [("null label", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(df)
    asked = bad[100:] + clean[200:] + ["ka lo waz-zpi.gg mi", "ka w a z z p i g g lo", "lo grumxblefex"]
    got = toxicity.score_toxicity(spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i long, text string"), model)
    got = got.toPandas().sort_values("i").toxicity.to_numpy() >= 0.5
    assert got[:50].mean() > 0.95 and got[50:150].mean() < 0.05 and got[150:].all()
    assert toxicity.score_toxicity(corpus, model, score="score").where("score between 0 and 1").count() == corpus.count()
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(df.limit(0))).count() == 0


def test_quality_of_held_out_texts(spark, corpus, empty):
    rng = np.random.default_rng(3)
    good = [sentence(rng, int(rng.integers(20, 300))) for _ in range(200)]
    junk = [re.sub(" ", "%%% ", sentence(rng, int(rng.integers(20, 300)))) for _ in range(200)]
    df = spark.createDataFrame([(t, 1) for t in good[:150]] + [(t, 0) for t in junk[:150]], "text string, quality int")
    model = quality.fit_quality(df)
    assert (model.probability(pa.array(good[150:])) > 0.5).mean() > 0.95
    assert (model.probability(pa.array(junk[150:])) < 0.5).mean() > 0.95
    assert quality.score_quality(corpus, model, score="score").where("score between 0 and 1").count() == corpus.count()
    assert quality.score_quality(empty, quality.fit_quality(df.limit(0))).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark, corpus, empty, texts):
    rng = np.random.default_rng(4)
    a, b = sentence(rng, 600), sentence(rng, 600)
    df = spark.createDataFrame([(a, a[:1500] + b[1500:1600] + a[1600:], b)], "a string, b string, c string")
    row = fingerprints.fingerprints(df, {"a": "x", "b": "y", "c": "z"}).select(
        fingerprints.likeness(F.col("x"), F.col("y")), fingerprints.likeness(F.col("x"), F.col("z")),
        fingerprints.likeness(F.col("x"), F.col("x"))).first()
    assert row[0] > 0.8 and row[1] < 0.4 and row[2] == 1
    pairs = fingerprints.with_next(corpus.where("doc_id > 5"), "doc_id").collect()
    order = sorted((r for r in texts if (r[0] or 0) > 5), key=lambda r: r[0])
    assert {(r.doc_id, r.next_text) for r in pairs} == {(r[0], order[(i + 1) % len(order)][1]) for i, r in enumerate(order)}
    assert fingerprints.with_next(corpus, "doc_id").count() == len(texts)
    assert fingerprints.with_next(empty, "doc_id").count() == 0


def test_page_template_leaves_the_article(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><header>Site</header><div class='menu'><a href=/>home</a></div>"
                f"<div id=c><h2>Title {i} &amp; more</h2><p>First   part {i}<p>Second <b>part</b></div><div>Always the same line</div>"
                f"<div class='comments'><p>comment {i}</div><script>var a = '</p>';</script><footer>f</footer></body></html>")

    rows = [(i, "http://host.example/a", page(i)) for i in range(5)] + [(5, None, None), (6, "::", ""), (7, "http://other.example", "only text")]
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(5)] == [f"Title {i} & more\nFirst part {i}\nSecond part" for i in range(5)]
    assert (got[5], got[6], got[7]) == ("", "", "only text")


def test_wrappers_named_like_asides_keep_the_article(spark):
    def page(i, wrapper, inner):
        part = f"A long enough first part of story {i}"
        return (f"<body><div class='{wrapper}'><{inner}><h1>Title {i}</h1><p>{part}<p>More</{inner}><div class=sidebar>Side {i}</div></div>"
                f"<div class=comments><p>{'a comment ' * 3}{i}</div></body>")

    kinds = [("layout has-sidebar", "article"), ("no-sidebar", "div"), ("page-header-fixed", "main"), ("plain", "div")]
    rows = [(10 * k + i, f"http://host{k}.example/{i}", page(i, *kind)) for k, kind in enumerate(kinds) for i in range(4)]
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        10 * k + i: f"Title {i}\nA long enough first part of story {i}\nMore" for k in range(4) for i in range(4)}


def test_packing_reads_added_tokens_as_such(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a<|endoftext|>b <|endoftext|> <|endoftext|"
    row = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), length=64).toPandas().sort_values("start")
    ids = np.frombuffer(b"".join(row.ids), "<u4").tolist()
    assert ids == [*coder.encode(text, add_special_tokens=False).ids, 1] and ids.count(50256) == 2


def test_packing_keeps_every_token_once(corpus, empty, texts):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(corpus, length=256).toPandas()
    got["n"] = got.ids.map(len) // 4
    for _, part in got.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert (part.offset == part.n.cumsum() - part.n).all() and bin(part.n.sum()).count("1") == 1 and part.n.sum() <= 256
    for doc, text in texts:
        if doc and doc > 5:
            ids = np.frombuffer(b"".join(got[got.doc_id == doc].sort_values("start").ids), "<u4").tolist()
            assert ids == [*coder.encode(text, add_special_tokens=False).ids, 1]
    assert packing.pack_documents(empty).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("odd", ["corpus", "empty"])
def test_pipeline_stages_take_odd_rows(spark, request, odd, scratch):
    import corpus_pipeline

    docs = request.getfixturevalue(odd).withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(4, 0), (7, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("i", "nothing of this occurs")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
    found = corpus_pipeline.run(spark, scratch)
    assert found.select("doc_id").distinct().count() == (0 if odd == "empty" else corpus_size(docs))


def corpus_size(docs):
    """Ids left when one of each group of near copies stays."""
    return near_duplicate_groups(docs).where("kept").select("doc_id").distinct().count()
