"""Jobs over the text tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import alignment, html, imatch, mixing, ngram_join, passages, phrases, private, quality, secrets, tokens, toxicity
from marquee.llm.scratch import small_batches
from marquee.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, from the ratings in ``labels``."""
    docs = _table(spark, data_dir, "documents")
    return quality.score(docs, quality.train(docs, _table(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids, by their CRC-32, is
    never learned from, so that its rows (``held_out``) measure the model."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), usable=~held_out)
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and training cost."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, tokens and passwords in every document, by pattern and by randomness."""
    docs = _table(spark, data_dir, "documents")
    return secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))


def lexicon_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprint of every document and of an edited form of it."""
    return imatch.fingerprints(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return html.extract(_table(spark, data_dir, "pages"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that all languages get equal shares of the tokens."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mixing_rates(docs, mixing.train(docs))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and which documents are contaminated."""
    return phrases.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    kept = passages.without_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word runs agree to 80 percent or more."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by form and by context."""
    return private.personal_data(_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align(_table(spark, data_dir, "documents"), *paths)[0]
