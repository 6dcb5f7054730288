"""The corpus pipeline: raw documents to token numbers in five stages.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the tables
that stages learn from or search for. All but the last return the columns of
``documents``. ``run`` writes each stage's result to the shared work folder before
the next one reads it, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, jobs, near_duplicates, personal_data, quality
from ledgerline.llm.shared import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that probably reach the top quality grade."""
    model = quality.train_grades(docs, jobs.rated(read_table(spark, folder, "labels")), levels=3)
    return quality.grade(docs, model).where("kept").select(docs.columns)


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, a whole number for each id and text.

    It is the id itself, but where different texts share an id, all but one of them
    get a large number made from both.
    """
    content = F.xxhash64("text")
    texts = docs.groupBy("doc_id").agg(F.min(content).alias("first_text"), F.max(content).alias("last_text"))
    shared = written(texts.where("first_text != last_text").select("doc_id", "first_text"), "shared-ids")
    large = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return (docs.join(shared, "doc_id", "left")
            .withColumn("text_key", F.when(F.col("first_text") != content, large).otherwise(F.col("doc_id")))
            .drop("first_text"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; repeated rows of it count once.

    Different texts with the same id are judged separately; of these, all but one come after all other ids.
    """
    named = with_text_key(docs.where("doc_id is not null"))
    groups = near_duplicates.near_duplicates(named, key="text_key")
    dropped = groups.where("not kept").select("text_key").distinct()
    kept = named.join(dropped, "text_key", "left_anti").dropDuplicates(["text_key"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it replaced.

    What is found is written before it is replaced: in one job both steps would keep
    Python workers of their own, and all of these stay in memory for the next stage.
    """
    out = personal_data.redact(written(personal_data.find_personal_data(docs), "corpus-found"))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, lang, source, ids): the BPE token numbers of each document."""
    return bpe.encode(docs, jobs.vocabulary("byte_bpe_50k.json")).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
