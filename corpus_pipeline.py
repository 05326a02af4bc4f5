"""From raw documents to training sequences.

Each stage takes what the one before it kept, stored as Parquet. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm import decontamination, packing, privacy, toxicity
from ratescope.llm.near_duplicates import near_duplicate_groups
from ratescope.llm.queries import contaminated, table, training_rows
from ratescope.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.fit_toxicity(training_rows(docs, table(spark, sf_dir, "labels"), "toxic", 3000))
    return toxicity.score_toxicity(docs, model, score="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that also tells texts under one id apart."""
    return docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; of rows without words only repeated ones go."""
    keyed = _keyed(docs)
    kept = near_duplicate_groups(keyed, "_row_key").where("kept").select("_row_key").distinct()
    return keyed.join(kept, "_row_key").dropDuplicates(["_row_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark phrases cover a twentieth or more."""
    keyed = _keyed(docs)
    found = decontamination.search_index(decontamination.build_index(keyed, "_row_key"), table(spark, sf_dir, "benchmark"))
    hit = found.withColumn("n_hit", decontamination.words_hit()).where(contaminated()).select(F.col("key").alias("_row_key"))
    return keyed.join(hit, "_row_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    found = privacy.find_personal_data(docs, privacy.disclosing_terms(docs), spans="_spans")
    text = F.when(F.col("text").isNotNull(), privacy.redacted(F.col("text"), F.col("_spans")))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.coalesce(F.char_length("text"), F.col("n_chars"))
        found = found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
