import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlake.llm.mixing import MixtureConfig, mix_sources, sample_mixture
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, words
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        budget_per_weight = (
            (budget - sum(capped.values())) / uncapped_weight if uncapped_weight else 0
        )
        targets = {
            source: capped.get(source, weights[source] * budget_per_weight)
            for source in sizes
        }
        sources_over_cap = [
            source for source in sizes if targets[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return targets
        capped.update(
            {source: max_epochs * sizes[source] for source in sources_over_cap}
        )


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    counts = {"B": 2, "a": 400, "b": 60, "é": 25, "😀": 90, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "word " * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    return [
        *rows,
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
        (7, "", "empty"),
        (7, "", "empty"),
    ]


@pytest.mark.parametrize(
    "mixture, weights",
    [
        (
            MixtureConfig((5, 2, 1)),
            {"B": 5, "a": 2, "b": 1, "empty": 5, "é": 2, "😀": 1, None: 5},
        ),
        (MixtureConfig({"b": 1, None: 0.5}, budget_share=9), {"b": 1, None: 0.5}),
    ],
)
def test_sampled_source_sizes_approximate_capped_targets(
    spark, records, mixture, weights
):
    rows = mix_sources(
        create_local_dataframe(spark, records, SCHEMA), mixture
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(records)
    sizes = Counter()
    for row in rows:
        assert row.size == len(words(row.text))
        sizes[row.source] += row.size
    targets = reference_targets(
        sizes, Counter(weights), mixture.budget_share * sizes.total()
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        (source_stats,) = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 20
        full_epochs = int(target // max(sizes[source], 1))
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }


def test_mixture_is_independent_of_partitioning(spark, records, without_broadcasts):
    docs = create_local_dataframe(spark, records, SCHEMA)
    mixture = MixtureConfig((5, 2, 1))
    expected_copies = Counter()
    for row in mix_sources(docs.coalesce(1), mixture).collect():
        expected_copies[row[:3]] += row.copies
    sampled_df = sample_mixture(
        corpus.with_conflicting_columns(docs.repartition(5)), mixture
    )
    assert "Python" not in get_executed_plan(sampled_df)
    assert (
        Counter(
            row[:3] for row in sampled_df.collect() if corpus.has_clashing_columns(row)
        )
        == +expected_copies
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "id % 3 AS grade"
    )
    quality = F.get(F.lit([float("nan"), 1.0, 4.0]), F.col("grade").cast("int"))
    sampled_df = sample_mixture(
        docs, MixtureConfig([1], budget_share=0.04), size=F.lit(1), quality=quality
    )
    counts_by_grade = dict(sampled_df.groupBy("grade").count().collect())
    assert (
        counts_by_grade.keys() == {1, 2}
        and counts_by_grade[1] + counts_by_grade[2] == 1_200
    )
    assert 3.2 < counts_by_grade[2] / counts_by_grade[1] < 4.6


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            mix_sources(
                create_local_dataframe(spark, [], SCHEMA), MixtureConfig((5, 2, 1))
            )
        )
        == []
    )
