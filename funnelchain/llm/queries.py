"""Jobs over the corpus tables in one folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from funnelchain.llm.decontamination import benchmark_copies
from funnelchain.llm.language import identify_languages, is_held_out, learn_languages
from funnelchain.llm.near_duplicates import deduplicate_documents
from funnelchain.llm.packing import pack_documents
from funnelchain.llm.personal_data import find_personal_data
from funnelchain.llm.quality import judge_quality
from funnelchain.llm.repeated_paragraphs import repeated_paragraphs
from funnelchain.llm.repeated_passages import repeated_passages
from funnelchain.llm.secrets import find_secrets
from funnelchain.llm.token_counts import count_tokens
from funnelchain.llm.vector_codes import vector_codes
from funnelchain.llm.vector_search import top_products


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingle sets have a Jaccard similarity of at least 0.85."""
    return deduplicate_documents(table(spark, data_dir, "documents"))


def repeated_document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 40 words or more that occur in the documents more than once.

    Whole lines that repeat exactly or nearly have a ``paragraph``; passages that repeat
    exactly, inside lines or across them, have a ``first_word`` and ``n_words``.
    """
    docs = table(spark, data_dir, "documents")
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as spans."""
    return find_secrets(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms in every document, as spans."""
    return find_personal_data(table(spark, data_dir, "documents"))


def benchmark_copies_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold exact or edited copies of benchmark items."""
    return benchmark_copies(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "second_lang", "second_share")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of the embeddings as a code of 16 parts."""
    return vector_codes(table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every 50th vector with all others."""
    embeddings = table(spark, data_dir, "embeddings")
    return top_products(embeddings, embeddings.where("vec_id % 50 = 0"))
