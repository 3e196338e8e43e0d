"""Corpus token counts and truncation statistics for any context limit.

All statistics derive from an exact histogram of tokenized lengths. It is tiny relative to the
corpus: n distinct lengths need at least n(n-1)/2 tokens, so 10^14 tokens give at most 15 million
rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import total
from churnlake.llm.bpe import BytePairCodec
from churnlake.operators.ordered import OrderedGroups
from churnlake.sources.scratch import materialize


def compute_token_length_histogram(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Count the tokens in each text and apply `compute_length_histogram`.

    Null texts have length 0, and duplicate rows are counted separately.
    """
    return compute_length_histogram(
        docs.select(codec.count(text_column).alias("n_tokens"))
    )


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens` value, or no rows for empty input.

    - `n_docs`: number of documents of this length.
    - `docs_at_least`, `tokens_at_least`: suffix sums over documents of at least this length.
    - `total_docs`, `total_tokens`: corpus totals, repeated on every row.
    - `quantile`: fraction of documents of at most this length.
    - `truncated_tokens`: tokens remaining if every document is truncated to this length.
    """
    length = F.col("n_tokens")
    doc_count = F.col("n_docs")
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    )
    totals = counts.agg(total(doc_count), total(doc_count * length)).first()
    total_docs, total_tokens = (F.lit(value).cast("bigint") for value in totals)
    running_totals = (
        OrderedGroups.of(counts.withColumn("shortness", -length), [], ["shortness"])
        .with_total_before("longer_docs", doc_count)
        .with_total_before("longer_tokens", doc_count * length)
    )
    longer_docs = F.col("longer_docs")
    longer_tokens = F.col("longer_tokens")
    return running_totals.rows.select(
        "n_tokens",
        "n_docs",
        (longer_docs + doc_count).alias("docs_at_least"),
        (longer_tokens + doc_count * length).alias("tokens_at_least"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        F.try_divide(total_docs - longer_docs, total_docs).alias("quantile"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` with `quantile >= share`."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    candidates = exploded.filter(F.col("quantile") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute `truncated_docs` (documents over the limit) and `kept_tokens` per `context_limit`.

    Uses the suffix sums at the first length above each limit, so limits need not appear in the
    histogram.
    """
    limit = F.explode(F.lit(list(limits)).cast("array<bigint>"))
    exceeds_limit = F.col("n_tokens") > F.col("context_limit")
    longer_docs, longer_tokens = (
        F.max(F.when(exceeds_limit, F.col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    return (
        histogram.withColumn("context_limit", limit)
        .groupBy("context_limit")
        .agg(
            longer_docs.alias("truncated_docs"),
            (
                F.max("total_tokens")
                - longer_tokens
                + F.col("context_limit") * longer_docs
            ).alias("kept_tokens"),
        )
    )
