"""From raw documents to training tokens: five stages, each stored before the next one reads it.

Null and empty texts leave at the first stage. Rows without an id go through all
stages like others. Of repeated rows, as of all near duplicates, one stays. An empty
table gives an empty result. Extra columns stay up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortly.llm import decontamination, language, mixing, simhash, token_files
from cohortly.llm.queries import word_tokenizer
from cohortly.llm.storage import store, stored_tables


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in some language, a missing label filled in; those without a letter go."""
    return language.in_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that small sources weigh more."""
    return mixing.mixed(docs, mixing.flattened_shares(docs))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Written token files, read back: each document's place, length and checksum."""
    return token_files.read_checksums(token_files.write_token_files(docs, word_tokenizer()))


STAGES = [
    ("known languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark_leaks),
    ("source mixture", mixed_sources),
    ("training tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Once a stage is stored, what led to it is removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with stored_tables(spark) as tables:
        for name, stage in STAGES:
            tables.remove_all_but_last()
            docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
