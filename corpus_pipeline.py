"""Prepares collected documents for training, stage by stage.

Rejects texts by quality rules, keeps one text of each near-duplicate group, drops texts that hold
benchmark passages, mixes the sources to their weights and deals the result into shards.  Each
stage is a function of (spark, docs, tables_dir); its result is written as Parquet before the next
stage reads it, so a restarted or lost task repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphload.llm import decontaminate, mixing, near_duplicates, quality_rules, sharding
from graphload.llm.common import staged, table

SHARDS = 40


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def uncontaminated_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mixed_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def sharded_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", uncontaminated_texts),
    ("source mix", mixed_texts),
    ("shards", sharded_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table through all stages: its kept rows with shard and slot."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
