"""From raw documents to a mixed, tokenised training corpus.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps.
They are written as Parquet between stages, so a lost executor never costs more than the
stage it was running. The last stage writes the token dataset and returns its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, languages, mixing, simhash, tokens
from eventide.llm.queries import SOURCE_WEIGHTS
from eventide.session import new_work_dir, read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language; texts without any letters go.

    Without any labelled text there are no languages to tell apart, and all texts with letters stay.
    """
    profiles = languages.learn_profiles(docs)
    if not profiles:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = languages.identify(docs, profiles)
    return found.where(found["lang_pred"] != languages.UNKNOWN).select(docs.columns)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark passages."""
    marked = decontamination.mark_contaminated(docs, read_table(spark, base_dir, "benchmark"))
    return marked.where("not contaminated").select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.emit_copies(mixing.mix_sources(docs, SOURCE_WEIGHTS), docs.columns)


def token_dataset(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token dataset."""
    return tokens.tokenise(docs, tokens.tokenizer_spec())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_near_copy),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_to_weights),
    ("tokens", token_dataset),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
