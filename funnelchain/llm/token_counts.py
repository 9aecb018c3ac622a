"""Token counts of whole texts with a whole-token shortcut."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchain.llm.tokens import whole_tokens, worker_encoder
from funnelchain.llm.workers import python_ready


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens.

    The driver proves once which vocabulary strings encode alone as one token
    (the list is as long as the vocabulary at most). Pre-tokens among them count
    as one; only the rest are merged. Returns ``doc_id, n_bytes, n_tokens,
    over_limit``. A null text counts as empty: 0 bytes and 0 tokens. Repeated
    rows give repeated results; other columns are ignored.
    """
    proven = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_path))

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        count = worker_encoder(tokenizer_path, proven, True)
        return texts.map(count)

    text = F.coalesce("text", F.lit(""))
    return (
        python_ready(docs).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
