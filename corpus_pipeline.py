"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data folder. Every stage
except the last preserves its input columns. To run the full pipeline:
`spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.mixing import sample_mixture
from churnlake.llm.quality_classifier import QualityClassifier
from churnlake.llm.queries import MIXTURE, encoded_with_digests, table
from churnlake.llm.simhash import drop_near_duplicates
from churnlake.llm.substrings import clean_repeated_passages
from churnlake.session import start_session
from churnlake.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and drop those it rejects, such as texts with no words."""
    return QualityClassifier.fit(docs).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to exactly one row, keeping the smallest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars` and drop documents that lose all their words."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean_repeated_passages(docs).withColumn("n_chars", n_chars)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to three times, preserving its ID. Null counts as its own source."""
    return sample_mixture(docs, MIXTURE)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token IDs and add digests of the IDs and the decoded text."""
    return encoded_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder", help="folder that holds documents.parquet")
    parser.add_argument("output_folder", help="new folder for the encoded documents")
    args = parser.parse_args()
    with start_session("corpus pipeline", {}) as spark:
        run(spark, args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
