"""Jobs over the tables of a corpus: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe, contamination, fingerprints, languages, mixing, personal_data, secret_spans, text_probability, token_alignment, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_spans(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from a part of them."""
    return languages.predict_languages(_table(spark, folder, "documents"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), vocabulary_path())


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model of the corpus."""
    return text_probability.text_probabilities(_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from a part of the labels."""
    return toxicity.predict_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans.scan_documents(spark, _table(spark, folder, "documents"))


def fingerprint_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_digests(_table(spark, folder, "documents"), os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of the sources by weight."""
    return mixing.mixed_amounts(_table(spark, folder, "documents"))
