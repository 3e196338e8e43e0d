"""Exact substring deduplication across a corpus, using one FM-index per shard.

Searching every document in every shard would take quadratic time. Instead, text is partitioned so
that all occurrences of a word window are in the same shard:

1. A window's *anchor* is its minimizer: the smallest hash among its n-grams. Identical windows have
   the same anchor, and adjacent windows usually do too. A window whose anchor occurs nowhere else
   cannot be a duplicate.
2. Each remaining anchor gets a partition key, `home`, which identifies a block of one document
   containing it. Consecutive windows with the same partition key are shuffled as one *passage*.
   Identical passages are counted and sent to the shard only once.
3. Each shard covers a set of partition keys. Its task builds an FM-index of their passages, runs a
   backward search for each, and reports where the matching statistics reach the window length.

Hot keys with more text than a shard should hold, such as those of widely copied templates, are
repartitioned using whole windows as anchors and smaller blocks. Hashes only determine partitioning;
duplicates are detected by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.evaluation import evaluate_once
from churnlake.functions.numbers import total
from churnlake.llm.arrays import (
    WordSpans,
    build_binary_array,
    apply_in_chunks,
    hash_ngrams,
    build_list_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    iter_text_chunks,
)
from churnlake.llm.columns import text_as_binary, document_key, pack_rows, unpacked
from churnlake.llm.fm_index import END, FMIndex
from churnlake.operators.lookup import LookupTable, hot_keys, salt_count, compute_salt
from churnlake.session import get_shuffle_partitions
from churnlake.sources.scratch import materialize, temporary_tables

_SPANS = "array<struct<start: int, end: int>>"
# A shard's passages are searched in lockstep, so the longest one determines the iteration count.
_PASSAGE_WINDOWS = 256
# Factor by which the block size shrinks when hot keys are repartitioned.
_REFINEMENT = 64

_Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Match length and sharding settings for substring deduplication.

    Only `window_words` affects the result. Partition keys identify blocks of `block_words` words.
    Passages are spread evenly across shards, within the size bounds in `shard_words`. Indexing a
    shard takes about 150 bytes of memory per word.
    """

    window_words: int = 35
    anchor_words: int = 16
    block_words: int = 4096
    shard_words: tuple[int, int] = (5_000, 400_000)

    def __post_init__(self):
        if (
            min(
                self.window_words,
                self.anchor_words,
                self.block_words,
                *self.shard_words,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")

    def refined(self) -> SubstringDedupConfig:
        block_words = max(1, self.block_words // _REFINEMENT)
        return replace(self, anchor_words=self.window_words, block_words=block_words)


def remove_repeated_passages(
    docs: DataFrame,
    settings: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including the
    first. Each row is returned with its cleaned text, `n_words` (before removal), `n_removed` and
    `removed_spans` (sorted, disjoint, half-open ranges of word indices). Words are removed with
    their trailing whitespace; all other bytes are preserved. Null texts stay null and have no
    words. Repeated rows count as duplicates of each other, and ids may be null or non-unique.
    """
    stats_columns = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return unpacked(
        _with_repeats_removed(docs, settings, id_column, text_column), stats_columns
    )


def clean_repeated_passages(
    docs: DataFrame,
    settings: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like `remove_repeated_passages`, but add no columns and drop rows emptied by the removal."""
    is_fully_removed = (F.col("cut.n_removed") > 0) & (
        F.col("cut.n_removed") == F.col("cut.n_words")
    )
    return unpacked(
        _with_repeats_removed(docs, settings, id_column, text_column).filter(
            ~is_fully_removed
        )
    )


def _with_repeats_removed(
    docs: DataFrame, settings: SubstringDedupConfig, id_column: str, text_column: str
) -> DataFrame:
    key = F.struct(*document_key(id_column, text_column)).alias("key")
    texts = docs.select(key, text_as_binary(text_column).alias("text"))
    with temporary_tables(docs.sparkSession) as store:
        spans = _find_repeated_spans(texts, settings, store)
        spans_by_doc = materialize(
            spans.groupBy("key").agg(_collect_sorted_set("start", "end").alias("spans"))
        )

    @F.arrow_udf(
        f"text binary, n_words bigint, n_removed bigint, removed_spans {_SPANS}"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [
            _remove_spans(texts[rows], spans[rows]) for rows in iter_text_chunks(texts)
        ]
        return pa.concat_arrays(chunks)

    text = F.col("row")[text_column]
    removal_result = remove_spans_udf(
        F.coalesce(text, F.lit("")).cast("binary"), "spans"
    )
    rows = LookupTable(spans_by_doc, ["key"]).join_by_shuffle(
        pack_rows(docs, key), "left"
    )
    cleaned_text = F.when(text.isNotNull(), F.col("cut.text").cast("string"))
    return rows.select("row", evaluate_once(removal_result).alias("cut")).withColumn(
        "row", F.col("row").withField(text_column, cleaned_text)
    )


def _find_repeated_spans(
    texts: DataFrame, settings: SubstringDedupConfig, store: _Materializer
) -> DataFrame:
    """Return word ranges that exactly cover the repeated windows in each (`key`, `text`) row."""
    occurrences = store(_passages(texts, settings, store))
    has_duplicates = (F.count(F.lit(1)) > 1).alias("has_copies")
    passages = store(
        occurrences.groupBy("digest", "home", "words", "text").agg(has_duplicates)
    )
    duplicate_spans = passages.filter("has_copies").select(
        F.col("digest").alias("key"),
        F.lit(0).alias("start"),
        F.col("words").alias("end"),
    )
    spans_by_passage = store(
        _find_shared_spans(passages, settings, store)
        .unionByName(duplicate_spans)
        .groupBy(F.col("key").alias("digest"))
        .agg(_merge_spans(_collect_sorted_set("start", "end")).alias("spans"))
    )
    positions = occurrences.select("key", "first", "digest")
    positions_with_spans = LookupTable(spans_by_passage, ["digest"]).join_by_shuffle(
        positions
    )
    return positions_with_spans.select("key", "first", F.inline("spans")).select(
        "key",
        *((F.col("first") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _passages(
    texts: DataFrame, settings: SubstringDedupConfig, store: _Materializer
) -> DataFrame:
    """Return passages that may contain repeated windows. Each window is in at most one passage."""

    @F.arrow_udf(
        "array<struct<anchor: bigint, first: int, windows: int, recurs: boolean>>"
    )
    def find_anchor_runs_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(texts, partial(_find_anchor_runs, settings=settings))

    with temporary_tables(texts.sparkSession) as store_temp:
        runs = _assign_anchor_blocks(
            store_temp(texts.select("key", F.inline(find_anchor_runs_udf("text")))),
            settings,
        )
        sorted_runs = _collect_sorted_set("first", "windows", "home").alias("runs")
        runs_by_text = store(runs.groupBy("key").agg(sorted_runs))

    @F.arrow_udf("array<struct<first: int, words: int, home: bigint, text: binary>>")
    def extract_passages_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_passages(texts[rows], runs[rows], settings)
                for rows in iter_text_chunks(texts)
            ]
        )

    texts_with_runs = LookupTable(runs_by_text, ["key"]).join_by_shuffle(texts)
    passages = texts_with_runs.select(
        "key", F.inline(extract_passages_udf("text", "runs"))
    )
    return passages.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _assign_anchor_blocks(runs: DataFrame, settings: SubstringDedupConfig) -> DataFrame:
    """Keep runs whose anchor occurs more than once and add the anchor's partition key, `home`."""
    # A hot anchor is known to repeat and is keyed by its own hash, so its runs need no co-location.
    num_salts = salt_count(hot_keys(runs, ["anchor"]), ["anchor"])
    salted = runs.withColumn("salt", compute_salt(runs, num_salts))
    anchor_window = Window.partitionBy("anchor", "salt")
    block_id = F.xxhash64("key", F.floor(F.col("first") / settings.block_words))
    occurrence_count = F.sum(F.col("recurs").cast("int") + 1).over(anchor_window)
    partition_key = F.when(num_salts > 1, F.xxhash64("anchor")).when(
        occurrence_count > 1, F.min(block_id).over(anchor_window)
    )
    return (
        salted.repartition("anchor", "salt")
        .withColumn("home", partition_key)
        .dropna(subset="home")
    )


def _find_shared_spans(
    passages: DataFrame, settings: SubstringDedupConfig, store: _Materializer
) -> DataFrame:
    """Return spans that occur at least twice among the distinct passages, keyed by digest."""
    total_words = passages.agg(total(F.col("words"))).first()[0]
    num_partitions = get_shuffle_partitions(passages.sparkSession)
    shard_words = int(np.clip(total_words // num_partitions, *settings.shard_words))
    num_shards = max(1, total_words // shard_words)
    passages = passages.select(F.col("digest").alias("key"), "text", "home", "words")

    def search_passages(df: DataFrame) -> DataFrame:
        def search(shard: pa.Table) -> pa.Table:
            return _search_shard(shard, settings.window_words)

        shard = F.pmod("home", F.lit(num_shards)).cast("int").alias("shard")
        partitioned = df.select(shard, "key", "text").repartitionById(
            min(num_shards, num_partitions), "shard"
        )
        return partitioned.groupBy("shard").applyInArrow(
            search, "key binary, start int, end int"
        )

    # Once fully refined, each partition key covers a single window's text and cannot be skewed.
    if settings == settings.refined():
        return search_passages(passages)
    words_per_key = passages.groupBy("home").agg(F.sum("words").alias("words"))
    skewed_keys = store(
        words_per_key.filter(F.col("words") > shard_words).select("home")
    )
    if skewed_keys.isEmpty():
        return search_passages(passages)
    skewed_lookup = LookupTable(skewed_keys, ["home"])
    skewed_passages = skewed_lookup.join(passages, "left_semi").select("key", "text")
    skewed_spans = _find_repeated_spans(skewed_passages, settings.refined(), store)
    return search_passages(skewed_lookup.join(passages, "left_anti")).unionByName(
        skewed_spans
    )


def _collect_sorted_set(*fields: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*fields)))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a passage's sorted span array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField("end", F.greatest(last_span.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.start <= last_span.end, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.array().cast(_SPANS), merge_span)


def _build_struct_list_array(offsets: np.ndarray, **fields) -> pa.ListArray:
    return build_list_array(
        offsets, pa.StructArray.from_arrays(fields.values(), fields.keys())
    )


def _find_anchor_runs(texts: pa.Array, settings: SubstringDedupConfig) -> pa.Array:
    """Find each text's runs of windows sharing an anchor, and flag runs where its n-gram recurs."""
    words = WordSpans.of(texts)
    window_words = settings.window_words
    anchor_words = min(settings.anchor_words, window_words)
    ngram_hashes = hash_ngrams(words.hashes(), anchor_words).view(np.int64)
    anchors, covered = ngram_hashes, 1
    while step := min(covered, window_words - anchor_words + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    window_counts = np.maximum(words.counts - window_words + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    text_offsets = lengths_to_offsets(window_counts)
    anchors = anchors[window_starts]
    ngram_hashes = ngram_hashes[window_starts]
    is_run_start = run_start_mask(anchors)
    is_run_start[text_offsets[:-1][window_counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    # If a window starts with its anchor and the next window shares that anchor, the n-gram recurs.
    repeat_indices = np.flatnonzero((anchors == ngram_hashes)[:-1] & ~is_run_start[1:])
    has_repeat = np.zeros(len(run_starts), bool)
    has_repeat[np.searchsorted(run_starts, repeat_indices, "right") - 1] = True

    offsets = np.searchsorted(run_starts, text_offsets)
    return _build_struct_list_array(
        offsets,
        anchor=anchors[run_starts],
        first=(run_starts - np.repeat(text_offsets[:-1], np.diff(offsets))).astype(
            np.int32
        ),
        windows=np.diff(run_starts, append=len(anchors)).astype(np.int32),
        recurs=has_repeat,
    )


def _extract_passages(
    texts: pa.Array, runs: pa.Array, settings: SubstringDedupConfig
) -> pa.Array:
    """Merge each text's adjacent runs with the same partition key and extract their words."""
    offsets, runs = unpack_list_array(runs)
    first_words, window_counts, partition_keys = (
        field.to_numpy() for field in runs.flatten()
    )
    text_indices = lengths_to_run_ids(np.diff(offsets))
    window_offsets = lengths_to_offsets(window_counts)
    group_starts = np.flatnonzero(
        run_start_mask(text_indices, partition_keys, first_words - window_offsets[:-1])
    )
    group_lengths = np.diff(window_offsets[group_starts], append=window_offsets[-1])

    passage_counts = -(-group_lengths // _PASSAGE_WINDOWS)
    run_indices = np.repeat(group_starts, passage_counts)
    passage_offsets = _PASSAGE_WINDOWS * concat_ranges(0, passage_counts)
    window_counts = np.minimum(
        np.repeat(group_lengths, passage_counts) - passage_offsets, _PASSAGE_WINDOWS
    )
    first_words = first_words[run_indices] + passage_offsets
    word_counts = window_counts + settings.window_words - 1
    words = WordSpans.of(texts)
    starts = words.offsets[text_indices[run_indices]] + first_words
    return _build_struct_list_array(
        np.searchsorted(run_indices, offsets),
        first=first_words.astype(np.int32),
        words=word_counts.astype(np.int32),
        home=partition_keys[run_indices],
        text=pa.array(words.phrases(starts, starts + word_counts), pa.binary()),
    )


def _search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    words = WordSpans.of(shard["text"].combine_chunks())
    data, offsets = words.spaced()
    word_ids = build_binary_array(offsets, data).dictionary_encode().indices.to_numpy()
    symbols = np.insert(word_ids + 1, words.offsets[1:], END)

    # Every passage matches itself in the index, so a duplicate needs at least two occurrences.
    match_lengths = FMIndex(symbols).matching_statistics(symbols, occurrences=2)
    starts = np.flatnonzero(match_lengths >= window_words)
    starts, ends = _merged(starts, starts + match_lengths[starts])
    passage_offsets = lengths_to_offsets(words.counts + 1)
    passage_indices = np.searchsorted(passage_offsets, starts, "right") - 1
    return pa.table(
        {
            "key": shard["key"].take(passage_indices),
            "start": (starts - passage_offsets[passage_indices]).astype(np.int32),
            "end": (ends - passage_offsets[passage_indices]).astype(np.int32),
        }
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    offsets, spans = unpack_list_array(spans)
    text_offsets = lengths_to_offsets(words.counts + 1)
    shift = np.repeat(text_offsets[:-1], np.diff(offsets))
    starts, ends = _merged(*(bound.to_numpy() + shift for bound in spans.flatten()))
    offsets = np.searchsorted(starts, text_offsets)
    shift = np.repeat(text_offsets[:-1], np.diff(offsets))
    starts = (starts - shift).astype(np.int32)
    ends = (ends - shift).astype(np.int32)

    cleaned_texts = texts.to_pylist()
    for row in np.flatnonzero(np.diff(offsets)):
        text, span_slice = cleaned_texts[row], slice(offsets[row], offsets[row + 1])
        byte_offsets = words.starts[words.offsets[row] : words.offsets[row + 1]]
        byte_offsets = np.append(
            byte_offsets - byte_offsets[0] + len(text) - len(text.lstrip()), len(text)
        )
        retained_ranges = zip(
            [0, *byte_offsets[ends[span_slice]]],
            [*byte_offsets[starts[span_slice]], len(text)],
        )
        cleaned_texts[row] = b"".join(text[start:end] for start, end in retained_ranges)
    removed_counts = np.diff(lengths_to_offsets(ends - starts)[offsets])
    spans = _build_struct_list_array(offsets, start=starts, end=ends)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), words.counts, removed_counts, spans],
        ["text", "n_words", "n_removed", "removed_spans"],
    )
