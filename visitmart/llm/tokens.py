"""Token counts per section, attributed by character offsets.

Tokens can cross section boundaries, so encoding sections separately would not produce the tokens a model sees.
Each document is therefore encoded once, as a whole, and the tokens' character spans are joined to the sections.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    transform,
    when,
)

from visitmart.llm import corpus
from visitmart.llm.batches import flat_map_rows
from visitmart.llm.vocabularies import Tokenizer

# How to attribute a token that spans several sections: to the first, the last, or the one with the largest overlap.
ATTRIBUTION_RULES = ("first", "last", "largest")

_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_COUNTS_SCHEMA = "doc_id long, n_tokens long, section_tokens array<long>, n_crossing_tokens long, n_outside_tokens long"


def count_section_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return the token count per section and the number of tokens that cross a section boundary.

    ``sections`` has one (start, end) row per section. Overlapping characters belong to the section that starts first.
    """
    order = np.argsort(sections[:, 0], kind="stable")
    section_starts, section_ends = sections[order].T
    section_starts[1:] = np.maximum(
        section_starts[1:], np.maximum.accumulate(section_ends)[:-1]
    )
    order, section_starts, section_ends = (
        values[section_starts < section_ends]
        for values in (order, section_starts, section_ends)
    )

    first, last = (
        np.searchsorted(section_ends, starts, "right"),
        np.searchsorted(section_starts, ends, "left") - 1,
    )
    starts, ends, first, last = (
        values[first <= last] for values in (starts, ends, first, last)
    )
    assignments = (last if rule == "last" else first).copy()
    if rule == "largest":
        for token in np.flatnonzero(first < last):
            spanned = slice(first[token], last[token] + 1)
            overlaps = np.minimum(section_ends[spanned], ends[token]) - np.maximum(
                section_starts[spanned], starts[token]
            )
            assignments[token] += overlaps.argmax()
    num_crossing = np.count_nonzero(
        (starts < section_starts[first]) | (ends > section_ends[first])
    )
    return np.bincount(order[assignments], minlength=len(sections)), num_crossing


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections_col: str | None = None,
    rule: str = "largest",
) -> DataFrame:
    """Count the tokens in each row's ``text``, in total and per section.

    ``sections_col`` names an array column of structs with ``start`` and ``end``, as zero-based, end-exclusive code
    point offsets. By default, the sections are the paragraphs, including their trailing newlines. A token that spans
    several sections is attributed according to ``rule``; under "largest", ties go to the earlier section.

    Returns ``doc_id``, ``n_tokens``, ``section_tokens`` in input order, ``n_crossing_tokens`` and ``n_outside_tokens``
    (tokens that overlap no section, so the counts always add up). Null text has no tokens, nor do null, empty or
    reversed sections. Duplicate rows are counted separately, and empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"{rule!r} is none of {', '.join(ATTRIBUTION_RULES)}")

    def count_row_tokens(
        doc_id: int | None, text: str, spans: list[list[int]] | None = None
    ) -> Iterator[tuple]:
        if sections_col is None:
            spans = [paragraph.span() for paragraph in _PARAGRAPH.finditer(text)]
        starts, ends = tokenizer.spans(text)
        counts, num_crossing = count_section_tokens(
            starts, ends, np.array(spans or [], np.int64).reshape(-1, 2), rule
        )
        yield doc_id, len(starts), counts, num_crossing, len(starts) - counts.sum()

    columns = [col("doc_id").cast("long"), corpus.sanitize_text("text")]
    if sections_col is not None:
        columns.append(transform(sections_col, _span).alias("spans"))
    return flat_map_rows(docs.select(columns), count_row_tokens, _COUNTS_SCHEMA)


def _span(section: Column) -> Column:
    return when(
        section.start < section.end, array(section.start, section.end)
    ).otherwise(lit([0, 0]))


def concat_text_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record their offsets in ``sections``. Nulls become empty strings."""
    values = [coalesce(name, lit("")) for name in fields]
    spans, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return records.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(spans)}
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's total and per-paragraph token counts."""
    return count_tokens(
        corpus.read_corpus(spark, data_dir), Tokenizer.load(vocabulary_path)
    )
