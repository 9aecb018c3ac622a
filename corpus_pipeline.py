"""From raw documents to packed training sequences.

Stages run one after another. Each gets what its predecessor kept, and its
result is written as Parquet and read again, so a lost executor or a failed
stage never costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelchain.llm.decontamination import benchmark_copies
from funnelchain.llm.language import is_held_out, learn_languages, with_known_language
from funnelchain.llm.near_duplicates import deduplicate_documents
from funnelchain.llm.packing import pack_documents
from funnelchain.llm.personal_data import sanitise
from funnelchain.llm.queries import table, tokenizer_path
from funnelchain.llm.scratch import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no known language; without any labelled one, all stay."""
    return with_known_language(docs, learn_languages(docs.where(~is_held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(deduplicate_documents(docs).where("not kept"), "doc_id", "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold exact or edited copies of benchmark items."""
    return docs.join(benchmark_copies(docs, table(spark, data_dir, "benchmark")), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kind."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut what is left into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces of the packed sequences."""
    docs = table(spark, data_dir, "documents")
    with Scratch(spark, "corpus") as scratch:
        for name, stage in STAGES:
            docs = scratch.table(stage(spark, docs, data_dir), keep=name == STAGES[-1][0])
        return docs
