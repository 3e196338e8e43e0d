"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source's budget is first filled with full epochs. For the remainder, each document gets a
sampling key: an exponential variate divided by its quality. Selecting documents in key order is
weighted sampling without replacement, and a prefix sum of their sizes finds the cutoff key that
meets the budget. Only keys and sizes are sorted; documents are just compared with their source's
cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.evaluation import evaluate_fields_once
from churnlake.llm.columns import (
    pack_rows,
    text_or_empty,
    hash_to_uniform,
    unpacked,
    count_words,
)
from churnlake.operators.lookup import LookupTable, null_safe_join
from churnlake.operators.ordered import OrderedGroups
from churnlake.sources.scratch import materialize

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling budget for a data mixture.

    `weights` maps sources to weights; unlisted sources get 0. If it is a sequence, weights are
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    `budget_share` times the corpus size, split by weight. Each source is capped at `max_epochs`
    times its own size, and any shortfall is redistributed to the other sources, up to their caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget_share, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def letter_share(text: Column) -> Column:
    """Return the fraction of letters and whitespace as a simple quality score; null if empty."""
    other_char_count = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]"))
    return 1 - F.try_divide(other_char_count, F.length(text))


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size`, number of `copies` in the mixture, `source_size` and `target`.

    `size` and `quality` default to the word count and `letter_share` of the `text` column. A null
    or negative size counts as 0. Rows with null, NaN or non-positive quality are sampled last.
    Documents are never split, so a source misses its target by at most half a document. Sampling
    keys depend only on the seed, id, size and quality: reruns are deterministic, and rows that
    share these values are selected or dropped together. Null is a valid source and a valid id.
    """
    size = count_words(text_or_empty("text")) if size is None else size
    quality = letter_share(text_or_empty("text")) if quality is None else quality
    quality = F.nanvl(quality.cast("double"), F.lit(0.0))
    metrics = F.struct(
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.greatest(quality, F.lit(_MIN_QUALITY)).alias("quality"),
    )
    keyed_df = pack_rows(
        docs,
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        evaluate_fields_once(metrics),
    ).withColumn(
        "key",
        -F.log(hash_to_uniform("id", "size", seed=config.seed)) / F.col("quality"),
    )

    key_sizes_df = materialize(
        keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    budgets_df = materialize(_compute_source_budgets(key_sizes_df, config))
    plan_df = materialize(
        null_safe_join(
            budgets_df,
            _compute_sampling_cutoffs(key_sizes_df, budgets_df),
            ["source"],
            "left",
        )
    )
    is_sampled = F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False))
    return unpacked(
        LookupTable(plan_df, ["source"]).join(keyed_df),
        {
            **{name: F.col(name) for name in ("size", "source_size", "target")},
            "copies": F.col("epochs") + is_sampled.cast("bigint"),
        },
    )


def sample_mixture(docs: DataFrame, config: MixtureConfig, **kwargs) -> DataFrame:
    """Return the input rows unchanged, each repeated by its `copies` count from `mix_sources`."""
    row_column = "_" * max(map(len, docs.columns)) + "original"
    mixed_df = mix_sources(docs.withColumn(row_column, F.struct("*")), config, **kwargs)
    return mixed_df.select(
        F.inline(F.array_repeat(row_column, F.col("copies").cast("int")))
    )


def _compute_source_budgets(
    key_sizes_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's size and target, splitting the target into `epochs` and `remainder`."""
    source_sizes_df = key_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    size = F.col("source_size")
    weight = F.col("weight")
    sources_df = materialize(_with_weights(source_sizes_df, config.weights))
    max_size = size * config.max_epochs
    target = F.least(
        max_size.cast("double"), weight * _compute_size_per_weight(sources_df, config)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources_df.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weights[name])) for name in weights
        )
        return sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ordered_sources = OrderedGroups.of(
        sources_df.withColumn("last", source.isNull()), [], ["last", "source"]
    )
    ranked_df = ordered_sources.with_total_before("rank", F.lit(1)).rows
    weight_index = (F.col("rank") % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked_df.select(
        *sources_df.columns, F.get(weight_array, weight_index).alias("weight")
    )


def _compute_size_per_weight(sources_df: DataFrame, config: MixtureConfig) -> float:
    """Compute the budget per unit of weight for sources below their cap (water-filling).

    Sources reach their caps in order of size / weight. For each source, assuming that all earlier
    ones are capped gives a lower bound. One of these bounds is exact, so the result is the maximum.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_size, total_weight = sources_df.agg(F.sum(size), F.sum(weight)).first()
    if not total_weight:
        return 0.0
    weighted_df = sources_df.filter(weight > 0).withColumn("fills_at", size / weight)
    cumulative_df = (
        OrderedGroups.of(weighted_df, [], ["fills_at", "source"])
        .with_total_before("size_before", size)
        .with_total_before("weight_before", weight)
        .rows
    )
    remaining_budget = (
        total_size * config.budget_share - F.col("size_before") * config.max_epochs
    )
    remaining_weight = F.greatest(total_weight - F.col("weight_before"), weight)
    return cumulative_df.agg(F.max(remaining_budget / remaining_weight)).first()[0]


def _compute_sampling_cutoffs(
    key_sizes_df: DataFrame, budgets_df: DataFrame
) -> DataFrame:
    """Find each source's inclusive cutoff key, where cumulative size is closest to `remainder`."""
    size = F.col("size")
    cumulative_df = (
        OrderedGroups.of(key_sizes_df, ["source"], ["key"])
        .with_total_before("before", size)
        .rows
    )
    joined_df = LookupTable(budgets_df.select("source", "remainder"), ["source"]).join(
        cumulative_df
    )
    selected_df = joined_df.filter(F.col("before") + size / 2 < F.col("remainder"))
    return selected_df.groupBy("source").agg(F.max("key").alias("cutoff"))
