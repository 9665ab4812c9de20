"""Per-document token counts, computed in a single scan without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from panelkit.llm.byte_pairs import BytePairs
from panelkit.llm.texts import map_text_column


def count_tokens(docs: DataFrame, tokenizer: BytePairs, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row.

    Pre-tokens known to be a single token count as 1; only the rest go through BPE merging. A
    special token in the text counts as one token, and none are added. Null and empty texts have 0
    tokens, long texts are not truncated, and duplicate rows and null ids are preserved. Extra
    columns are dropped, and empty input gives empty output.
    """
    n_tokens = map_text_column(lambda texts: pa.array(tokenizer.count(texts)), "long")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
