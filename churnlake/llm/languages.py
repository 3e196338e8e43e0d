"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character n-grams (n = 1 to 3).
Spherical k-means fits several centroids per language to cover different scripts or registers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.arrays import (
    apply_in_chunks,
    map_characters,
    lengths_to_run_ids,
    sum_runs,
    iter_text_chunks,
    value_counts,
)
from churnlake.llm.columns import text_as_binary, pack_rows, hash_to_uniform, unpacked
from churnlake.operators.winners import top_per_key

UNDETERMINED = "und"
# Each centroid takes 256 kB, so this caps the model sent to every task at 256 MB.
MAX_CENTROIDS = 1024

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Odd 32-bit multiplier derived from the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Flag bit above the code point range for combining marks, which are word characters but not letters.
_MARK = 1 << 21
_KMEANS_ITERATIONS = 8
_TEXTS_PER_CENTROID = 10

# (bucket indices, values) for one text.
_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Each centroid has one column in `centroids` and one entry in `languages` and `usual_cosines`.

    Short texts have low similarity to every centroid, so `usual_cosines` stores a power law
    (factor, exponent, ceiling) that gives the expected cosine similarity of a text in that
    language as a function of its distinct n-gram count.
    """

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    usual_cosines: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        centroids_per_language: int = 4,
        max_texts_per_language: int = 2_000,
    ) -> LanguageModel:
        """Fit the model on rows that have a language label and at least one letter.

        Document frequencies use all of these rows. Centroids are fitted on a hash-based sample of
        at most `max_texts_per_language` distinct texts. Raises `ValueError` if the languages would
        need more than `MAX_CENTROIDS` centroids in total.
        """
        labelled_df = docs.select(
            F.col(language_column).cast("string").alias("language"),
            text_as_binary(text_column).alias("text"),
        ).filter(F.col("language").isNotNull())
        max_languages = MAX_CENTROIDS // centroids_per_language
        counts_df = labelled_df.groupBy("language").agg(F.approx_count_distinct("text"))
        text_counts = dict(counts_df.take(max_languages + 1))
        if len(text_counts) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages; use fewer centroids for each"
            )

        idf = _compute_idf(labelled_df.select("text"))
        count_map = F.map_from_arrays(
            *(F.lit(list(items)) for items in (text_counts, text_counts.values()))
        )
        fraction = (
            2 * max_texts_per_language / count_map[F.col("language")]
            if text_counts
            else F.lit(0)
        )
        candidates_df = labelled_df.withColumn(
            "draw", hash_to_uniform("text", seed=0)
        ).filter(F.col("draw") < fraction)
        sample_df = top_per_key(
            candidates_df.distinct(),
            ["language"],
            [candidates_df.draw],
            max_texts_per_language,
        )

        def fit_centroids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _fit_language_centroids(batches, idf, centroids_per_language)

        schema = (
            "language string, number int, centroid array<float>, usual array<double>"
        )
        centroid_table = (
            sample_df.groupBy("language").applyInArrow(fit_centroids, schema).toArrow()
        )
        centroid_table = centroid_table.sort_by(
            [("language", "ascending"), ("number", "ascending")]
        )
        centroids, power_law_params = (
            centroid_table[name].combine_chunks().flatten().to_numpy()
            for name in ("centroid", "usual")
        )
        centroid_matrix = centroids.reshape(-1, _BUCKETS).T.copy()
        return cls(
            idf,
            centroid_table["language"].to_pylist(),
            centroid_matrix,
            power_law_params.reshape(-1, 3),
        )

    def identify(
        self, docs: DataFrame, text_column: str = "text", min_closeness: float = 0.5
    ) -> DataFrame:
        """Predict each row's language from its text alone, preserving duplicate rows.

        `nearest_language` is the language of the nearest centroid (ties broken by name) and `score`
        is the cosine similarity to it. A text is `rejected` if its score is below `min_closeness`
        times the expected similarity, as happens for an unknown language. `language` is `und` for
        rejected texts and the nearest language otherwise. If the text is null or has no letters,
        or the model is empty, both language columns are `und` and the score is 0.
        """
        predict = partial(_find_nearest_language, **vars(self))

        @F.arrow_udf("nearest string, score double, closeness double")
        def nearest_centroid_udf(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(texts, predict)

        scored_df = pack_rows(
            docs, nearest_centroid_udf(text_as_binary(text_column)).alias("match")
        )
        nearest = F.col("match.nearest")
        is_rejected = F.col("match.closeness") < min_closeness
        return unpacked(
            scored_df,
            {
                "language": F.when(is_rejected, UNDETERMINED).otherwise(nearest),
                "nearest_language": nearest,
                "score": F.col("match.score"),
                "rejected": is_rejected,
            },
        )


def _find_nearest_language(
    texts: pa.Array,
    idf: np.ndarray,
    languages: Sequence[str],
    centroids: np.ndarray,
    usual_cosines: np.ndarray,
) -> pa.Array:
    matches = []
    for buckets, values in _build_tfidf_vectors(texts, idf):
        if not len(buckets) or not languages:
            matches.append((UNDETERMINED, 0.0, 0.0))
            continue
        similarities = values @ centroids.take(buckets, axis=0)
        best_index = similarities.argmax()
        score = min(float(similarities.max()), 1.0)
        factor, exponent, ceiling = usual_cosines[best_index]
        expected_score = min(factor * len(buckets) ** exponent, ceiling)
        matches.append((languages[best_index], score, score / expected_score))
    return pa.StructArray.from_arrays(
        list(zip(*matches)), ["nearest", "score", "closeness"]
    )


def _folded(character: str, category: str) -> int:
    if category[0] == "L":
        return ord(character.lower()[0])
    return ord(character) | _MARK if category[0] == "M" else 0


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram counts per text as CSR (offsets, buckets, counts). Non-letters split words."""
    offsets, characters = map_characters(texts, _folded, np.uint32)
    prev_chars = np.append(np.uint32(0), characters)
    next_chars = np.append(characters, np.uint32(0))
    prev_chars[offsets] = next_chars[offsets] = 0
    has_letter = sum_runs(characters - np.uint32(1) < _MARK - 1, offsets, bool)
    in_word = (characters > 0) & np.repeat(has_letter, np.diff(offsets))
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )

    hashes, keys = np.uint32(0), []
    for code_points in (characters, prev_chars[:-1], next_chars[1:]):
        hashes = (
            (hashes ^ hashes >> 15) + code_points + np.uint32(1)
        ) * _HASH_MULTIPLIER
        keys.append((row_prefixes | hashes >> (32 - _BUCKET_BITS))[in_word])
    keys, counts = value_counts(np.concatenate(keys))
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return offsets, (keys % _BUCKETS).astype(np.int64), counts


def _build_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> list[_SparseVector]:
    offsets, buckets, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    values /= np.sqrt(sum_runs(values**2, offsets, float))[
        lengths_to_run_ids(np.diff(offsets))
    ]
    return list(zip(np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1])))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    doc_frequencies = (
        texts.mapInArrow(_count_document_frequencies, "bucket bigint, texts bigint")
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    counts = np.zeros(_BUCKETS + 1)
    counts[doc_frequencies["bucket"].to_numpy()] = doc_frequencies["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's texts per bucket. An extra bucket counts all texts with any n-gram."""
    counts = np.zeros(_BUCKETS + 1, np.int64)
    for texts in (batch["text"] for batch in batches):
        for chunk_slice in iter_text_chunks(texts):
            offsets, buckets, _ = _count_ngrams(texts[chunk_slice])
            counts[:-1] += np.bincount(buckets, minlength=_BUCKETS)
            counts[-1] += np.count_nonzero(np.diff(offsets))
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
    )


def _fit_language_centroids(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, max_centroids: int
) -> pa.RecordBatch:
    """Fit the centroids for one language.

    Only the vectors are kept in memory; their size is bounded regardless of text length.
    """
    vectors_by_hash = {}
    for batch in batches:
        language = batch["language"][0].as_py()
        texts = batch["text"]
        for chunk_slice in iter_text_chunks(texts):
            vectors_by_hash.update(
                zip(
                    batch["draw"][chunk_slice].to_pylist(),
                    _build_tfidf_vectors(texts[chunk_slice], idf),
                )
            )
    vectors = [
        vectors_by_hash[key]
        for key in sorted(vectors_by_hash)
        if len(vectors_by_hash[key][0])
    ]
    centroids, power_law_params = [], None
    if vectors:
        centroids = _spherical_k_means(
            vectors, min(max_centroids, 1 + len(vectors) // _TEXTS_PER_CENTROID)
        )
        power_law_params = _fit_power_law(
            [len(buckets) for buckets, _ in vectors],
            _compute_cosine_similarities(vectors, centroids),
        )
    return pa.record_batch(
        {
            "language": pa.array([language] * len(centroids), pa.string()),
            "number": np.arange(len(centroids), dtype=np.int32),
            "centroid": pa.array(centroids, pa.list_(pa.float32())),
            "usual": pa.array(
                [power_law_params] * len(centroids), pa.list_(pa.float64())
            ),
        }
    )


def _spherical_k_means(vectors: list[_SparseVector], k: int) -> list[np.ndarray]:
    """Fit at most `k` centroids using farthest-first initialisation."""
    centroids = [_compute_unit_centroid(vectors[:1])]
    while len(centroids) < k:
        centroids.append(
            _compute_unit_centroid(
                [
                    vectors[
                        _compute_cosine_similarities(vectors, centroids)
                        .max(axis=1)
                        .argmin()
                    ]
                ]
            )
        )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _compute_cosine_similarities(vectors, centroids).argmax(axis=1)
        clusters = (
            np.flatnonzero(assignments == cluster_id)
            for cluster_id in np.unique(assignments)
        )
        centroids = [
            _compute_unit_centroid([vectors[member] for member in members])
            for members in clusters
        ]
    return centroids


def _compute_unit_centroid(vectors: list[_SparseVector]) -> np.ndarray:
    vector_sum = np.bincount(*map(np.concatenate, zip(*vectors)), minlength=_BUCKETS)
    return (vector_sum / np.linalg.norm(vector_sum)).astype(np.float32)


def _compute_cosine_similarities(
    vectors: list[_SparseVector], centroids: list[np.ndarray]
) -> np.ndarray:
    centroid_matrix = np.stack(centroids, axis=1)
    return np.array(
        [values @ centroid_matrix.take(buckets, axis=0) for buckets, values in vectors]
    )


def _fit_power_law(ngram_counts: list[int], similarities: np.ndarray) -> list[float]:
    """Fit the highest cosine similarity as a power law of the distinct n-gram count.

    The exponent is regularised towards 0.5 (square-root growth) when the counts barely vary.
    """
    x = np.log(ngram_counts)
    y = np.log(similarities.max(axis=1))
    x_centred = x - x.mean()
    exponent = np.clip((x_centred @ y + 0.5) / (x_centred @ x_centred + 1), 0, 0.5)
    return [
        float(np.exp(y.mean() - exponent * x.mean())),
        float(exponent),
        float(np.exp(y.max())),
    ]
