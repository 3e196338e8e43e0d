"""Distributed sums over training rows, the only part of model fitting that runs on the cluster.

Task functions are closures that depend only on NumPy and Arrow, so this package does not need to
be installed on executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.models.inputs import CategoricalFeature, Feature, get_term_names
from churnlake.sources.scratch import cached

# Maps (subset index, outcomes, terms) for one batch to a partial sum. The two matrices have one
# row per outcome or term and one column per training row.
BatchAggregator = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class TrainingSet:
    """Encoded training rows in one or more subsets, each standardised independently.

    A subset contains all rows except one held-out fold. `sizes` and `churned` have one value per
    subset; `means` and `deviations` have one row per subset. Missing values are mean-imputed.
    Constant or all-null terms have a standard deviation of 0 and standardise to 0.
    """

    def __init__(
        self,
        blocks_df: DataFrame,
        inputs: Sequence[Feature],
        held_out: Sequence[int | None],
    ):
        self._blocks = blocks_df
        self.width = len(get_term_names(inputs))
        self.inputs = inputs
        self._held_out = list(held_out)
        self._measure()

    @classmethod
    @contextmanager
    def of(
        cls,
        df: DataFrame,
        inputs: Sequence[Feature],
        outcomes: Sequence[str] = ("label",),
        fold: Column | None = None,
        held_out: Sequence[int | None] = (None,),
    ) -> Iterator[TrainingSet]:
        """Yield a training set, cached until the context exits. `outcomes[0]` is the label."""
        encoded_df = df.select(
            (F.lit(0) if fold is None else fold).alias("fold"),
            *outcomes,
            *(
                feature.encoded().alias(f"input_{index}")
                for index, feature in enumerate(inputs)
            ),
        )
        with cached(_serialize_batches(encoded_df)) as blocks_df:
            yield cls(blocks_df, inputs, held_out)

    def total(self, aggregator: BatchAggregator, shape: tuple[int, ...]) -> np.ndarray:
        """Sum `aggregator` per subset in one pass over an intercept and the standardised terms."""
        return self._sum(self._on_standardised(aggregator), shape)

    def by_batch(
        self, aggregator: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Like `total`, but return each batch's partial result rows for the caller to aggregate."""
        aggregate_blocks = self._summaries(self._on_standardised(aggregator))
        return self._blocks.mapInArrow(
            lambda batches: (result for _, result in aggregate_blocks(batches)), schema
        )

    def _on_standardised(self, aggregator: Callable) -> Callable:
        means = self.means[:, :, None]
        scale_factors = compute_scale_factors(self.deviations)[:, :, None]

        def aggregate_standardised(subset, outcomes, terms):
            x = np.ones((1 + len(terms), terms.shape[1]))
            x[1:] = (terms - means[subset]) * scale_factors[subset]
            x[np.isnan(x)] = 0.0
            return aggregator(subset, outcomes, x)

        return aggregate_standardised

    def _measure(self) -> None:
        """Compute subset statistics in two passes to avoid the precision loss of raw squares."""

        def count_and_sum(_, outcomes, terms):
            values = np.vstack([outcomes[0], terms])
            return np.array(
                [(~np.isnan(values)).sum(axis=1), np.nansum(values, axis=1)]
            )

        non_null_counts, sums = self._sum(count_and_sum, (2, 1 + self.width)).swapaxes(
            0, 1
        )
        self.sizes, self.churned = non_null_counts[:, 0], sums[:, 0]
        non_null_counts = np.maximum(non_null_counts[:, 1:], 1)
        means = sums[:, 1:] / non_null_counts

        def sum_centred_moments(subset, _, terms):
            centred = terms - means[subset, :, None]
            return np.nansum([centred, centred * centred], axis=2)

        centred_sums, sums_of_squares = self._sum(
            sum_centred_moments, (2, self.width)
        ).swapaxes(0, 1)
        with np.errstate(all="ignore"):
            stddevs = np.sqrt(
                (sums_of_squares - centred_sums**2 / non_null_counts)
                / (self.sizes[:, None] - 1)
            )
        has_variance = np.isfinite(stddevs) & (stddevs > np.spacing(np.abs(means)))
        self.means = np.where(np.isfinite(means), means, 0.0)
        self.deviations = np.where(has_variance, stddevs, 0.0)

    def _summaries(self, aggregator: Callable) -> Callable:
        """Build a task function that yields (subset index, partial result) pairs for each block."""
        held_out = self._held_out
        first_input = -len(self.inputs)
        category_indices = [
            (
                np.arange(1, 1 + len(feature.terms))[:, None]
                if isinstance(feature, CategoricalFeature)
                else None
            )
            for feature in self.inputs
        ]

        def aggregate_blocks(batches):
            for block in chain.from_iterable(batch["block"] for batch in batches):
                record_batch = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
                fold, *columns = (
                    column.to_numpy(zero_copy_only=False)
                    for column in record_batch.columns
                )
                outcomes = np.vstack(columns[:first_input], dtype=float)
                encoded = zip(columns[first_input:], category_indices)
                terms = np.vstack(
                    [x if indices is None else x == indices for x, indices in encoded],
                    dtype=float,
                )
                for subset, held_out_fold in enumerate(held_out):
                    train_mask = (
                        slice(None) if held_out_fold is None else fold != held_out_fold
                    )
                    yield subset, aggregator(
                        subset, outcomes[:, train_mask], terms[:, train_mask]
                    )

        return aggregate_blocks

    def _sum(self, aggregator: BatchAggregator, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the batches within each partition, then shuffle only the non-zero partial sums."""
        aggregate_blocks, shape = self._summaries(aggregator), (
            len(self._held_out),
            *shape,
        )

        def sum_partition(batches):
            sums = np.zeros(shape)
            for subset, partial_sum in aggregate_blocks(batches):
                sums[subset] += partial_sum
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": sums.flat[nonzero_indices]}
            )

        partition_sums_df = self._blocks.mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        total = np.zeros(shape)
        for cell, value in partition_sums_df.groupBy("cell").sum("value").collect():
            total.flat[cell] = value
        return total


def compute_scale_factors(stddevs: np.ndarray) -> np.ndarray:
    """Return the factors that standardise centred terms: 1 / stddev, or 0 for a constant term."""
    return np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)


def _serialize_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch to one binary value to avoid converting rows on every pass."""

    def serialize(batches):
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize, "block binary")
