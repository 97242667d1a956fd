"""The corpus jobs over a folder of tables, each with its production settings.

Every job is a function of (spark, tables_dir) that applies one operator to its whole table and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.llm import (
    decontaminate, language_model, lexical_search, main_text, mixing, near_duplicates, packing, private_data, quality_ranker,
    quality_rules, sharding, token_records,
)
from graphload.llm.common import fold, staged, table

SHARDS = 40


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, its main text."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and whose passages they are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, table(spark, tables_dir, "benchmark"), drop_text=True)
    return found.select(
        "doc_id", "n_words", decontaminate.n_hit().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        decontaminate.items_digest().alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources to their target weights takes of it, and for which shards."""
    mix = mixing.Mix()
    docs = staged(table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.n_words().alias("size"), F.xxhash64(F.lit(mix.seed), "doc_id", "text").alias("order")), "sizes")
    return mixing.take(docs, "source", "size", F.col("order"), mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "mix_shards")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the identifiers found by form and all spans, those found by context included."""
    found = private_data.find(table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k.name) for k in private_data.KINDS],
        F.sha2(private_data.listed("base").cast("binary"), 256).alias("base_sha256"), private_data.listed("spans").alias("spans"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log probability; one fifth of the ids is only scored, one fifth sets the mixture weights."""
    part = fold(F.col("doc_id"), 5)
    return language_model.score(table(spark, tables_dir, "documents"), part == 1, part == 2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a quality score; one fifth of the ids is never learned from."""
    held_out = fold(F.col("doc_id"), 5) == 0
    ranked = quality_ranker.rank(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels"), ~held_out)
    return ranked.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token records and returns what the files hold, per document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.read_records(token_records.write_records(table(spark, tables_dir, "documents"), tokenizer))


def near_duplicates_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its shard and slot among shards of nearly equal bytes."""
    docs = staged(table(spark, tables_dir, "documents").select(
        "doc_id", sharding.size_of().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.text_hash().alias("text_hash")), "sizes")
    return sharding.assign_shards(docs, "text_hash", "size", "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text measures and whether it passes the quality rules."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept",
        "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio")


def packed_windows(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs the token ids of all documents into windows; per piece, its place in its document and in its window."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return packing.arrange(staged(packing.with_checksum(pieces), "piece-checksums")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item, the twenty documents whose words match it best."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return lexical_search.search(docs, items).select("item_id", "rank", "doc_id", "score")
