"""From a table of documents to tokenised training text.

Documents of low quality go first, then lines that other documents had before,
near-duplicate documents but one of each class, and documents that hold
benchmark items; what remains is encoded. Each stage is written as Parquet and
read again by the next one, so a lost executor repeats a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgrid.llm import benchmark_leaks, bpe, line_templates, near_duplicates, quality_rules
from tillgrid.llm.common import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that rules learnt from ``labels`` score as good."""
    rules = quality_rules.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines whose template occurred in another document before."""
    return line_templates.drop_recurring_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``."""
    return benchmark_leaks.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token_ids and n_tokens of every document."""
    return bpe.tokenize_documents(docs, bpe.rank_file())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
