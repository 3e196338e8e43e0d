"""Helpers for building small, fully synthetic test corpora."""

import random
import re

from pyspark.sql import functions as F

from churnlake.llm.columns import WORD_PATTERN
from churnlake.sources.small_tables import create_local_dataframe

SYLLABLES = {
    "north": "th er an wh ing ou ed st ly".split(),
    "south": "ci ón ado ñ ez que ll os ía".split(),
    "east": "ко ли на ст во ры же ду мя".split(),
}
# Null, empty and blank texts, unusual whitespace and characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a b c\x1cd\x0be\x0cf",
    "\x00 😀 İß",
    "x" * 70_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row id key text_hash score match cut ids words size spans _salt _right_key a.b".split()


def generate_text(seed, num_words: int, language: str = "north") -> str:
    """Generate deterministic sentences and lines of synthetic words with skewed frequencies."""
    rng = random.Random(f"{seed}-{language}")
    syllables = SYLLABLES[language]
    parts, starts_sentence = [], True
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        ends_sentence = i == num_words - 1 or rng.random() < 0.1
        parts.append(
            (word.capitalize() if starts_sentence else word) + "." * ends_sentence
        )
        parts.append("\n" if ends_sentence and rng.random() < 0.3 else " ")
        starts_sentence = ends_sentence
    return "".join(parts[:-1])


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of `doc_id` and `text`. IDs default to 0, 1, 2, ..."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def has_clashing_columns(row, but=()) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS if name not in but)


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node in `range(num_nodes)` with the smallest node in its connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
