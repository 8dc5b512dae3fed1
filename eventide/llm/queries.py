"""Corpus jobs over a folder of Parquet tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (alignment, decontamination, languages, line_templates, mixing, pieces, repeats, simhash,
                          spelling, tokens, urls)
from eventide.session import read_table

URL_RULES = (urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"),
             urls.Rule("block", "example.org", "/en/1"), urls.Rule("allow", "com", "/fr/"),
             urls.Rule("block", "com", "/de/"))
SOURCE_WEIGHTS = (5, 2, 1)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for every page's URL, by rule or else by its host's reputation."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).drop("url")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_contaminated(docs, read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", "longest")


def held_out() -> Column:
    """Whether a document is kept from the training of the language profiles."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by profiles learnt from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    profiles = languages.learn_profiles(docs.where(~held_out()))
    named = languages.identify(docs.select("doc_id", "text"), profiles, keep=["doc_id"])
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                         "component_id")


def token_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum in a token dataset, read back from it."""
    return tokens.tokenise(read_table(spark, base_dir, "documents"), tokens.tokenizer_spec())


def text_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages seen earlier are removed."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"))


def _piece_model() -> bytes:
    """The sentencepiece model in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    spec = tokens.tokenizer_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    aligned = alignment.align(read_table(spark, base_dir, "documents"), spec, _piece_model())
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text that they decode to."""
    model = _piece_model()
    encoded = pieces.with_piece_ids(read_table(spark, base_dir, "documents"), model)
    encoded = encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"), "piece_ids")
    decoded = pieces.with_decoded_text(encoded, model, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def misspelt(word: Column, doc_id: Column) -> Column:
    """The word with one letter left out, in one of 199 documents that hold it."""
    h = F.crc32(F.concat_ws(":", doc_id.cast("string"), word))
    at = (h % F.length(word)).cast("int")
    cut = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(h % 199 == 0, cut).otherwise(word)


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frequent word with the more frequent spelling it is a variant of."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    words = spelling.words(docs, keep=["doc_id"])
    words = words.select(misspelt(F.col("word"), F.col("doc_id")).alias("word"))
    return spelling.variants(spelling.frequent_words(words))
