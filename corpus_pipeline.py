"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the full output of the previous one. The first four only filter rows, leaving the schema and values
unchanged. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from visitmart.jobs.parameters import job_session
from visitmart.llm import decontamination, mixing, quality, sharding, simhash
from visitmart.llm.corpus import read_corpus
from visitmart.workspace import cleaned_up, materialize, new_output_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that match a benchmark item. Null texts never match."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, data_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the training mixture by source, language and topic. Texts without words are never sampled."""
    return mixing.sample_mixture(docs, mixing.TRAINING_MIX)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, replacing any existing columns with those names."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory for the next stage."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        output_path = new_output_path(spark, name)
        with cleaned_up(spark):
            docs = materialize(stage(spark, docs, data_dir), output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    args = parser.parse_args()
    spark = job_session("corpus pipeline")
    with cleaned_up(spark):
        sharding.write_shards(run(spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
