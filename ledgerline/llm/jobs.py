"""Corpus jobs over a folder of tables: each applies one operator with production parameters."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm import (bpe, decontamination, languages, near_duplicates, page_text, personal_data, quality, quality_rules,
                            resampling, source_divergence, token_counts, token_files, url_filter)
from ledgerline.llm.shared import read_table
from ledgerline.session import work_path


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(numbers: str) -> Column:
    return F.concat_ws(",", F.col(numbers).cast("array<string>"))


def _span_text(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of each document's BPE encoding and of the text decoded from it."""
    path = vocabulary("byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(documents, path), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(_joined("ids"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data, and of words that disclose it, in each document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_count_of(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS if kind != "term"]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_span_text(base), 256).alias("base_sha256"),
                        _span_text(F.col("spans")).alias("spans"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document, on shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and those items."""
    found = decontamination.find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                          read_table(spark, folder, "benchmark"))
    named = F.concat_ws(",", F.array_sort(F.col("hit_items").cast("array<string>")))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.size("hit_words").cast("long").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(named, 256).alias("items_sha256"), "contaminated")


def rated(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for poor text, 1 for good but toxic text, 2 for good clean text."""
    return labels.where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("rating"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of each document, and whether it is good enough to keep."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_grades(documents, rated(read_table(spark, folder, "labels")), levels=3)
    return quality.grade(documents, model).drop("text")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether rules and its language and source's spread keep it."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"))


#: Site rules of the URL filter: the longest that fits decides.
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = read_table(spark, folder, "pages")
    texts = page_text.extract_text(pages, page_text.train_extractor(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether site rules or blocked host names let each page in."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "matched")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.train_languages(documents.where(~held_out))
    found = languages.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


@F.arrow_udf(LongType())
def _checksum(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in ids], pa.int64())


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's tokens, as read back from the token files."""
    path = work_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), _checksum("ids").alias("ids_crc32"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from one another, and the terms that set each apart."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each document in bytes and in BPE tokens, and whether it exceeds a context of 1,024 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(documents, vocabulary("byte_bpe_50k.json"))
    return counts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                         (F.col("n_tokens") > 1024).alias("over_limit"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10, seed=2024)
