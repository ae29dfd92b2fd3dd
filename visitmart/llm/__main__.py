"""Run one corpus operator from Parquet to Parquet: ``python -m visitmart.llm <job> --help``."""

import json

from pyspark.sql import SparkSession

from visitmart.jobs.command_line import run_command
from visitmart.jobs.parameters import Parameter, job, one_of
from visitmart.llm import (
    decontamination,
    language,
    mixing,
    quality,
    sharding,
    simhash,
    tokens,
    url_filter,
)
from visitmart.llm.html import extraction
from visitmart.llm.passages import dedup
from visitmart.llm.passages.hashing import PassageHasher
from visitmart.llm.vocabularies import VOCABULARY_FOLDER_VARIABLE, Tokenizer

_DOCUMENTS_PARAM = Parameter(
    "documents", "Parquet table of doc_id, text, lang and source"
)
_PAGES_PARAM = Parameter("pages", "Parquet table of page_id, url and html")
_OUTPUT_PARAM = Parameter("output_dir", "new folder for the result")


def _parse_targets(text: str) -> dict[str, mixing.Target]:
    return {
        column: mixing.Target(**fields) for column, fields in json.loads(text).items()
    }


def _parse_rules(text: str) -> list[url_filter.Rule]:
    return [url_filter.Rule(*fields) for fields in json.loads(text)]


@job(
    "filter-urls",
    _PAGES_PARAM,
    _OUTPUT_PARAM,
    Parameter(
        "rules",
        'JSON such as [["block", "example.com", "/de/"]]',
        url_filter.RULES,
        _parse_rules,
    ),
)
def filter_urls(
    spark: SparkSession, pages: str, output_dir: str, rules: list[url_filter.Rule]
) -> None:
    """Allow or block each page based on URL rules and host reputation."""
    url_filter.classify_urls(spark.read.parquet(pages), rules).write.parquet(output_dir)


@job(
    "extract-text",
    _PAGES_PARAM,
    _OUTPUT_PARAM,
    Parameter("main_text", "column with known main texts to learn from", None),
)
def extract_text(
    spark: SparkSession, pages: str, output_dir: str, main_text: str | None
) -> None:
    """Extract the main text of each page."""
    pages_df = spark.read.parquet(pages)
    extraction.extract_main_text(
        pages_df, extraction.train_labeller(pages_df, main_text)
    ).write.parquet(output_dir)


@job(
    "identify-languages",
    _DOCUMENTS_PARAM,
    Parameter("labelled", "Parquet table of text and lang to learn from"),
    _OUTPUT_PARAM,
)
def identify_languages(
    spark: SparkSession, documents: str, labelled: str, output_dir: str
) -> None:
    """Predict each document's language."""
    model = language.train_language_model(spark.read.parquet(labelled))
    language.identify_languages(spark.read.parquet(documents), model).write.parquet(
        output_dir
    )


@job(
    "filter-quality",
    _DOCUMENTS_PARAM,
    _OUTPUT_PARAM,
    Parameter(
        "max_distance",
        "the greatest Mahalanobis distance that is kept",
        quality.MAX_DISTANCE,
        float,
    ),
)
def filter_quality(
    spark: SparkSession, documents: str, output_dir: str, max_distance: float
) -> None:
    """Drop short and repetitive documents, and outliers within each language and source."""
    quality.drop_low_quality(
        spark.read.parquet(documents), max_distance=max_distance
    ).write.parquet(output_dir)


@job(
    "drop-near-duplicates",
    _DOCUMENTS_PARAM,
    _OUTPUT_PARAM,
    Parameter("max_bits", "Hamming radius", simhash.MAX_HAMMING_DISTANCE, int),
)
def drop_near_duplicates(
    spark: SparkSession, documents: str, output_dir: str, max_bits: int
) -> None:
    """Keep one document from each cluster of near duplicates."""
    simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_bits=max_bits
    ).write.parquet(output_dir)


@job(
    "cut-repeats",
    _DOCUMENTS_PARAM,
    _OUTPUT_PARAM,
    Parameter("min_words", "shortest run to cut", PassageHasher.min_words, int),
)
def cut_repeats(
    spark: SparkSession, documents: str, output_dir: str, min_words: int
) -> None:
    """Remove paragraphs and passages that already appear in an earlier document."""
    dedup.remove_duplicate_spans(
        spark.read.parquet(documents), PassageHasher(min_words)
    ).write.parquet(output_dir)


@job(
    "decontaminate",
    _DOCUMENTS_PARAM,
    Parameter("benchmark", "Parquet table of item_id and text"),
    _OUTPUT_PARAM,
    Parameter(
        "max_bits",
        "Hamming radius; 3 suits very large benchmarks",
        decontamination.MAX_BITS,
        int,
    ),
)
def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output_dir: str, max_bits: int
) -> None:
    """Drop documents that contain an exact or near copy of a benchmark item."""
    docs = spark.read.parquet(documents)
    items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(docs, items, max_bits=max_bits).write.parquet(
        output_dir
    )


@job(
    "count-tokens",
    _DOCUMENTS_PARAM,
    _OUTPUT_PARAM,
    Parameter(
        "vocabulary",
        f"tokenizer file; by default the usual one in {VOCABULARY_FOLDER_VARIABLE}",
        None,
    ),
    Parameter(
        "sections", "column of start and end offsets; by default the paragraphs", None
    ),
    Parameter(
        "rule",
        f"who gets a crossing token: {', '.join(tokens.ATTRIBUTION_RULES)}",
        "largest",
        one_of(tokens.ATTRIBUTION_RULES),
    ),
)
def count_tokens(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    vocabulary: str | None,
    sections: str | None,
    rule: str,
) -> None:
    """Count tokens per document and per section."""
    counts = tokens.count_tokens(
        spark.read.parquet(documents), Tokenizer.load(vocabulary), sections, rule
    )
    counts.write.parquet(output_dir)


@job(
    "mix",
    _DOCUMENTS_PARAM,
    _OUTPUT_PARAM,
    Parameter(
        "targets",
        'JSON such as {"lang": {"weights": {"en": 3}}, "source": {"exponent": 0.5}}',
        None,
        _parse_targets,
    ),
    Parameter(
        "token_share", "the share of all tokens to draw", mixing.TRAINING_SHARE, float
    ),
    Parameter("seed", "another seed draws other documents", 0, int),
)
def mix(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    targets: dict | None,
    token_share: float,
    seed: int,
) -> None:
    """Sample documents to match target token proportions by source, language and topic."""
    sample = mixing.sample_mixture(
        spark.read.parquet(documents), targets or mixing.TRAINING_MIX, token_share, seed
    )
    sample.write.parquet(output_dir)


@job(
    "shard",
    _DOCUMENTS_PARAM,
    _OUTPUT_PARAM,
    Parameter("shards", "number of shards", sharding.SHARDS, int),
)
def shard(spark: SparkSession, documents: str, output_dir: str, shards: int) -> None:
    """Write the documents as shards of roughly equal size in bytes."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(documents), shards), output_dir
    )


JOBS = (
    filter_urls,
    extract_text,
    identify_languages,
    filter_quality,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    count_tokens,
    mix,
    shard,
)

if __name__ == "__main__":
    run_command("visitmart.llm", "Build a training corpus on Spark.", JOBS)
