"""Each operator over its whole table, with the parameters used in production.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortly.llm import (
    decontamination,
    embedding_links,
    fill_middle,
    language,
    language_model,
    mixing,
    nearest_neighbours,
    personal_data,
    simhash,
    token_files,
    toxicity,
    web_archives,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    return language.evaluate_languages(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether it was held out from learning."""
    return toxicity.evaluate_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near duplicates and group of every embedding."""
    return embedding_links.link_embeddings(_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and describe each page's record."""
    return web_archives.archive_round_trip(_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document, and whether it was held out from learning."""
    return language_model.evaluate_scores(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.personal_data_digest(_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whitened_components(_table(spark, data_dir, "embeddings"))


def fill_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, restore them and return digests of both."""
    return fill_middle.fill_middle_digests(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and number of copies per document that bring the sources to flattened token shares."""
    documents = _table(spark, data_dir, "documents")
    rated = mixing.mixing_rates(documents, mixing.flattened_shares(documents))
    return rated.select("doc_id", "source", "n_tokens", "rate", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place, length and checksum."""
    manifest = token_files.write_token_files(_table(spark, data_dir, "documents"), word_tokenizer())
    return token_files.read_checksums(manifest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as it stands or with other values put in."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
