"""One job per corpus query: each takes (spark, tables_dir) and covers every row of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.llm import (
    credentials, divergence, exact_copies, lexical_search, licences, maxent, mixing, near_copies, packing, phrases, toxicity, url_templates,
)
from mixspark.llm.common import fold, table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    return mixing.mix(table(spark, tables_dir, "documents")).drop("text_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces of 4096-token sequences, the ids as a checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Learnt from the labelled documents outside fold 0 of 5."""
    labels = table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.learn(table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 was held out from learning."""
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    score = F.col("toxicity.score")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    passages = F.size("toxicity.passages").alias("n_passages")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), passages)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.mark_copies(table(spark, tables_dir, "documents")).drop("text_key")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies and its number of links."""
    return near_copies.find_near_copies(table(spark, tables_dir, "documents")).drop("text_key")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under word counts and under the language model; fold 2 of 7 was held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = maxent.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: by the host rules, else by its path template."""
    return url_templates.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return divergence.judge_quality(table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that each document consists of or states in a line."""
    return licences.scan_licences(table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, the phrases of two to five words that belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, as candidates for contamination."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, and which of them look live."""
    return credentials.find_credentials(table(spark, tables_dir, "documents"))
