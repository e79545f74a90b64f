"""Turn raw documents into packed training sequences, stage by stage.

Documents of poor quality go first, then all but one of each group of near
duplicates, then long passages that repeat. What is left is mixed by source and
packed into sequences. Each stage takes the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import mixing, near_duplicates, packing, quality, repeated_text
from linkrank.llm.common import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text."""
    return quality.good_documents(docs, table(spark, base_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur again."""
    return repeated_text.unrepeated_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents so that each source reaches its share of words."""
    return mixing.mixed_documents(docs, table(spark, base_dir, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of one size."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated text", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, base_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, base_dir)
        if i + 1 < len(STAGES):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
