"""Named jobs on the tables of a corpus folder: one function of ``(spark, base_dir)`` each.

``base_dir`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet. Results carry
digests of texts and spans rather than the texts, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm import (alignment, decontamination, fingerprints, hard_negatives, html_extraction, language_model, packing,
                           privacy, quality, token_files, toxicity)
from ratescope.llm.near_duplicates import near_duplicate_groups
from ratescope.llm.sharding import shard_records


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(folds: int = 5):
    """Column: number of the fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts with their label, at most ``rows`` of either label, chosen by a hash of the id.

    The bounded list of ids is sent to the documents, so texts are not shuffled.
    """
    labels = labels.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).distinct()
    chosen = [labels.where(F.col(label) == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for v in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic; fold 0 is held out of the training."""
    documents, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(training_rows(documents, labels.where(fold() != 0), "toxic", 3000))
    return toxicity.score_toxicity(documents, model, score="score", keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality; fold 0 is held out of the training."""
    documents, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = quality.fit_quality(training_rows(documents, labels.where(fold() != 0), "quality", 3000))
    return quality.score_quality(documents, model, score="score", keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of each document among eight equal ones, by its id, and its shard among nine."""
    text = F.coalesce("text", F.lit(""))
    found = shard_records(table(spark, base_dir, "documents"), "doc_id", [1.0] * 8, {
        "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)})
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 85 percent similar."""
    return near_duplicate_groups(table(spark, base_dir, "documents"), percent=85)


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document under a model counted on all folds but fold 1."""
    documents = table(spark, base_dir, "documents")
    model = language_model.count_model(documents.where(fold() != 1))
    return language_model.score_texts(documents, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold() == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.totals["tokens"]).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of personal data in each document: identifiers by form, and terms that disclose them."""
    documents = table(spark, base_dir, "documents")
    found = privacy.find_personal_data(documents, privacy.disclosing_terms(documents), keep=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("email", "ip", "card", "phone")),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), joined("spans").alias("spans"))


def contaminated(n_hit="n_hit", n_words="n_words"):
    """Column: whether benchmark phrases cover a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark phrases of 13 words in each document: words covered, items, and whether it is contaminated."""
    index = decontamination.build_index(table(spark, base_dir, "documents"))
    found = decontamination.search_index(index, table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("exact", lambda s: s["item"])))
    found = found.withColumn("n_hit", decontamination.words_hit())
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.size("near").cast("long").alias("n_near"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document beside that of an edited copy, whose last quarter comes from the next document."""
    documents = table(spark, base_dir, "documents")
    packed = fingerprints.packed_texts(documents, "doc_id")
    rows = fingerprints.tails_replaced(fingerprints.with_next(packed, "doc_id", ["fingerprint", "packed"], documents), "doc_id")
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    found = html_extraction.extract_main_text(table(spark, base_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens, similar documents together."""
    found = packing.pack_documents(table(spark, base_dir, "documents"))
    return found.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("length"),
                        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Labels of every seventh are moved on by one first, as mislabelled rows."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, base_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    found = alignment.align_tokenizers(table(spark, base_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the binary token files written from the corpus."""
    path = token_files.write_token_files(table(spark, base_dir, "documents"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
