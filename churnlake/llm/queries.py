"""Queries that run each corpus operator with default settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.bpe import BytePairCodec
from churnlake.llm.columns import text_or_empty, split_words
from churnlake.llm.embeddings import group_similar_embeddings
from churnlake.llm.languages import LanguageModel
from churnlake.llm.mixing import MixtureConfig, mix_sources
from churnlake.llm.quality_classifier import QualityClassifier
from churnlake.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from churnlake.llm.simhash import group_by_simhash
from churnlake.llm.substrings import remove_repeated_passages
from churnlake.llm.token_counts import compute_token_length_histogram
from churnlake.llm.warc import archive_pages, build_page_index
from churnlake.operators.lookup import LookupTable
from churnlake.sources.scratch import materialize, create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read the archives back into an index."""
    archive_folder = create_scratch_folder(spark, "archives")
    archive_pages(table(spark, folder, "pages"), archive_folder)
    return build_page_index(spark, archive_folder)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.95 and mark which to keep per group."""
    return group_similar_embeddings(table(spark, folder, "embeddings"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows; return per-document counts and a digest of retained words."""
    retained_text = F.concat_ws(" ", split_words(text_or_empty("text")))
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length's document count, quantile and total tokens if truncated to it."""
    codec = BytePairCodec.load(spark, TOKENIZER)
    return compute_token_length_histogram(table(spark, folder, "documents"), codec)


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and `kept` flag from a weakly supervised classifier."""
    docs = table(spark, folder, "documents")
    return (
        QualityClassifier.fit(docs)
        .classify(docs)
        .select("doc_id", "quality_score", "kept")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mixture with source weights 5, 2, 1, 5, ..."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed_df = mix_sources(table(spark, folder, "documents"), MIXTURE)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's nearest language, holding out a quarter of them from training."""
    docs = table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    prediction = F.col("nearest_language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction, "score", "rejected"
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 3."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_by_simhash(table(spark, folder, "documents")).withColumn(
        "fingerprint", fingerprint_hex
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules, using high-quality, non-toxic documents as the trusted corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    trusted_ids_df = (
        table(spark, folder, "labels").filter(is_trusted).select("doc_id").dropna()
    )
    trusted_df = LookupTable(materialize(trusted_ids_df.distinct()), ["doc_id"]).join(
        docs, "left_semi"
    )
    return apply_quality_rules(docs, LikelihoodRatio.fit(trusted_df, docs)).drop("text")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encoded_with_digests(docs).drop("token_ids")


def encoded_with_digests(docs: DataFrame) -> DataFrame:
    """Encode documents as 32-bit `token_ids`, with `n_tokens`, `ids_sha256` and `decoded_sha256`."""
    codec = BytePairCodec.load(docs.sparkSession, TOKENIZER)
    summary_columns = {
        "n_tokens": (F.length("token_ids") / 4).cast("bigint"),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        codec.encode(docs, as_bytes=True, with_decoded=True)
        .withColumns(summary_columns)
        .drop("decoded")
    )
