"""Weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and a label model combines the votes into the
probability that it is high quality. These soft labels train a logistic regression on hashed
features (words and binned text metrics), which is then used to score the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.arrays import (
    WordSpans,
    build_binary_array,
    unpack_binary_array,
    apply_in_chunks,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    sum_runs,
    mix_bits,
    value_counts,
)
from churnlake.llm.columns import text_as_binary, pack_rows, hash_to_uniform, unpacked
from churnlake.llm.text_measures import measure
from churnlake.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    sigmoid,
    build_label_matrix,
)

_FEATURE_BITS = 18
# Thermometer encoding: a metric activates one feature for each bin edge it meets or exceeds.
_BIN_EDGES = 2.0 ** (np.arange(-10, 16) / 2)
_BIN_FEATURE_VALUE = 0.5
# Limits the distinct vote patterns to 3**14, which bounds the size of the vote count table.
_MAX_LABELLERS = 14
_BATCH_DOCUMENTS = 64
_STEPS = 600
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_training_documents: int = 20_000,
        training_word_budget: int = 4_000_000,
    ) -> QualityClassifier:
        """Fit the label model on all documents' votes and the logistic regression on a sample.

        The sample is selected by text hash and deduplicated. It has at most
        `max_training_documents` rows and, in expectation, at most `training_word_budget` words.
        With no training data, every text with at least one word scores 0.5.
        """
        if not 0 < len(labelling_functions) <= _MAX_LABELLERS:
            raise ValueError(f"there must be between 1 and {_MAX_LABELLERS} labellers")
        texts_df = docs.select(text_as_binary(text_column).alias("text"))
        vote_counts = _tally_votes(texts_df, labelling_functions)
        votes = unpack_binary_array(vote_counts["votes"].combine_chunks())[1].view(
            np.int8
        )
        doc_counts, word_counts = (
            vote_counts[name].to_numpy() for name in ("documents", "words")
        )
        label_model = LabelModel.fit(
            votes.reshape(-1, len(labelling_functions)), doc_counts
        )

        def build_examples(chunk: pa.Array) -> pa.Array:
            features, metrics = _extract_features(chunk)
            labels = label_model.posterior(
                build_label_matrix(labelling_functions, metrics)
            )
            return pa.StructArray.from_arrays(
                [features.to_arrow(), labels], ["features", "label"]
            )

        @F.arrow_udf("features array<struct<index: int, value: float>>, label double")
        def example_udf(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(texts, build_examples)

        fraction = min(
            max_training_documents / max(doc_counts.sum(), 1),
            training_word_budget / max(word_counts.sum(), 1),
        )
        sample = (
            texts_df.withColumn("draw", hash_to_uniform("text", seed=0))
            .filter(F.col("draw") < float(fraction))
            .distinct()
            .select("draw", example_udf.asNondeterministic()("text").alias("example"))
            .orderBy("draw")
            .limit(max_training_documents)
            .select("example.*")
            .toArrow()
        )
        features = _FeatureMatrix.from_arrow(sample["features"].combine_chunks())
        return cls(label_model, _train_weights(features, sample["label"].to_numpy()))

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        weights = self.weights

        def score_chunk(chunk: pa.Array) -> pa.Array:
            features, metrics = _extract_features(chunk)
            return pa.array(
                np.where(metrics["words"] > 0, sigmoid(features.times(weights)), 0.0)
            )

        @F.arrow_udf("double")
        def quality_score_udf(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(texts, score_chunk)

        return quality_score_udf(text_as_binary(text_column))

    def classify(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add `quality_score` and a `kept` flag to each row, preserving duplicate rows."""
        scored_df = pack_rows(docs, self.score(text_column).alias("score"))
        score = F.col("score")
        return unpacked(scored_df, {"quality_score": score, "kept": score >= threshold})

    def keep_good(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `classify` flags as `kept`, without adding columns."""
        return docs.filter(self.score(text_column) >= threshold)


@dataclass(frozen=True)
class _FeatureMatrix:
    """Sparse feature matrix in CSR format, with one row per document."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Array) -> _FeatureMatrix:
        offsets, entries = unpack_list_array(rows)
        return cls(offsets, *(field.to_numpy() for field in entries.flatten()))

    def to_arrow(self) -> pa.Array:
        fields = [self.indices.astype(np.int32), self.values.astype(np.float32)]
        return build_list_array(
            self.offsets, pa.StructArray.from_arrays(fields, ["index", "value"])
        )

    def take(self, row_indices: np.ndarray) -> _FeatureMatrix:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return _FeatureMatrix(
            lengths_to_offsets(lengths),
            self.indices[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sum_runs(weights[self.indices] * self.values, self.offsets, float)


def _tally_votes(
    texts_df: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> pa.Table:
    """Count `documents` and `words` for each distinct pattern of `votes`."""

    def compute_votes(chunk: pa.Array) -> pa.Array:
        words = WordSpans.of(chunk)
        votes = build_label_matrix(
            labelling_functions, measure(chunk, words, words.hashes())
        )
        packed_votes = build_binary_array(
            np.arange(len(chunk) + 1) * len(labelling_functions), votes
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed_votes, words.counts], ["votes", "words"]
        )

    @F.arrow_udf("votes binary, words bigint")
    def votes_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(texts, compute_votes)

    return (
        texts_df.select(votes_udf("text").alias("ballot"))
        .groupBy("ballot.votes")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum("ballot.words").alias("words"))
        .toArrow()
        .sort_by("votes")
    )


def _extract_features(texts: pa.Array) -> tuple[_FeatureMatrix, dict[str, np.ndarray]]:
    """Return the hashed feature matrix and the text metrics used to build it."""
    words = WordSpans.of(texts)
    hashes = words.hashes()
    metrics = measure(texts, words, hashes)

    def pack_keys(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return row_indices << _FEATURE_BITS | (
            hashes >> np.uint64(64 - _FEATURE_BITS)
        ).view(np.int64)

    word_keys, counts = value_counts(
        pack_keys(lengths_to_run_ids(words.counts), hashes)
    )
    word_values = np.sqrt(counts / words.counts[word_keys >> _FEATURE_BITS])
    bin_mask = np.stack(list(metrics.values()), axis=1)[:, :, None] >= _BIN_EDGES
    row_indices, bin_indices = np.nonzero(bin_mask.reshape(len(texts), -1))
    all_keys = np.concatenate(
        [word_keys, pack_keys(row_indices, mix_bits(bin_indices.astype(np.uint64)))]
    )
    values = np.concatenate(
        [word_values, np.full(len(row_indices), _BIN_FEATURE_VALUE)]
    )

    row_indices = all_keys >> _FEATURE_BITS
    order = np.argsort(row_indices, kind="stable")
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return (
        _FeatureMatrix(
            offsets, all_keys[order] & ((1 << _FEATURE_BITS) - 1), values[order]
        ),
        metrics,
    )


def _train_weights(features: _FeatureMatrix, labels: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy loss with AdaGrad, using mini-batches in a fixed order."""
    weights = np.zeros(1 << _FEATURE_BITS)
    squared_grad_sums = np.ones(1 << _FEATURE_BITS)
    for step in range(_STEPS if len(labels) else 0):
        row_indices = (step * _BATCH_DOCUMENTS + np.arange(_BATCH_DOCUMENTS)) % len(
            labels
        )
        batch = features.take(row_indices)
        errors = np.repeat(
            sigmoid(batch.times(weights)) - labels[row_indices], np.diff(batch.offsets)
        )
        active_indices, inverse = np.unique(batch.indices, return_inverse=True)
        gradient = np.bincount(inverse, errors * batch.values)
        squared_grad_sums[active_indices] += gradient**2
        weights[active_indices] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_indices])
        )
    return weights.astype(np.float32)
