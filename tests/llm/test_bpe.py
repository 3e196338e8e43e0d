import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm.bpe import BytePairCodec, EncodedText, concat_encodings, halves
from churnlake.llm.vocabulary import Vocabulary
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments whose tokenization depends on the surrounding text.
FRAGMENTS = [
    *"a ab the 's ' 'll 7 ! İ Σ é 漢 😀 ᄀ ᅡ ́ ̣ <|endoftext|> <|end".split(),
    *[" ", "\n", " ", "　", "\x1c", "\x85", "word ", " \n"],
]
FRAGMENT_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 90, 333]))
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(library(name).to_str())


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(name: str, text: str, leaf_chars: int) -> list[int]:
    chunks = halves(text, leaf_chars)
    ids_per_chunk = vocabulary(name).encode(pa.array(chunks))
    encodings = [
        EncodedText(chunk, ids.values.to_numpy())
        for chunk, ids in zip(chunks, ids_per_chunk)
    ]
    return concat_encodings(vocabulary(name), encodings).ids.tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(runs=FRAGMENT_RUNS_STRATEGY, leaf_chars=st.sampled_from([50, 200, 700]))
def test_chunked_encoding_matches_full_text_encoding(name, runs, leaf_chars):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert encode_in_chunks(name, text, leaf_chars) == reference_token_ids(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_bulk_merges_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *"aaeeinnorstTÉßÿ×.,-", *[" "] * 8, "ing", "ll"]
    texts = ["".join(rng.choices(fragments, k=400)) for _ in range(200)]
    texts += [generate_text(0, 3_000, language) for language in corpus.SYLLABLES]
    texts += [
        " ".join(
            unit * repeats for unit in ("a", "ab", "é") for repeats in range(1, 30)
        )
    ]
    assert vocabulary(name)._merges_in_bulk
    actual = vocabulary(name).encode(pa.array(texts)).to_pylist()
    assert actual == [reference_token_ids(name, text) for text in texts]


def test_concatenating_prose_chunks_reencodes_only_small_window(monkeypatch):
    vocab = vocabulary(TOKENIZER_FILES[0])
    text = generate_text(0, 3_000)
    encode_calls = []
    original_encode = vocab.encode
    monkeypatch.setattr(
        vocab,
        "encode",
        lambda texts: encode_calls.append(texts) or original_encode(texts),
    )
    assert encode_in_chunks(
        TOKENIZER_FILES[0], text, len(text) - 1
    ) == reference_token_ids(TOKENIZER_FILES[0], text)
    assert (
        sum(len(window.as_py()) for texts in encode_calls[1:] for window in texts)
        < len(text) / 10
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    unspaced_text = "".join(random.Random(0).choices("abcé漢", k=9_000))
    texts = [
        *EDGE_CASE_TEXTS,
        unspaced_text,
        "x<|endoftext|>" * 300,
        *(generate_text(n, 400 * n) for n in range(4)),
    ]
    rows = [
        *enumerate(texts),
        (None, unspaced_text),
        (1, texts[-1]),
        (1, texts[-1]),
        (1, texts[-2]),
    ]
    codec, (doc_ids, texts) = BytePairCodec.load(spark, name), zip(*rows)
    docs_df = corpus.with_conflicting_columns(documents(spark, texts, doc_ids))
    encoded_df = codec.encode(docs_df, leaf_chars=1_000)
    actual = encoded_df.withColumn(
        "decoded", codec.decode(F.col("token_ids"))
    ).collect()
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == Counter(
        (doc_id, *reference_token_ids(name, text)) for doc_id, text in rows
    )
    for row in actual:
        assert row.decoded == library(name).decode(
            row.token_ids, skip_special_tokens=False
        )
        assert corpus.has_clashing_columns(row)


def test_handles_invalid_token_ids_and_malformed_utf8(spark):
    codec = BytePairCodec.load(spark, TOKENIZER_FILES[0])
    ids_df = create_local_dataframe(
        spark, [(None,), ([320, None, -5, 10**6, 320],)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select(codec.decode(F.col("ids")))) == [
        ("",),
        ("a</w> a</w>",),
    ]
    # These bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert codec.encode(malformed_df).first().token_ids == reference_token_ids(
        TOKENIZER_FILES[0], "a�"
    )
    assert collect_sorted_rows(codec.encode(documents(spark, []))) == []
