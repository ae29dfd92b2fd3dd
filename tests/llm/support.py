"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import duckdb

from tests.support import assert_same_rows, make_df, collect_tuples
from visitmart.llm.corpus import TABLE_SCHEMAS

_random = random.Random(5)
VOCABULARY = sorted(
    {
        "".join(_random.choices(string.ascii_lowercase, k=_random.randint(4, 9)))
        for _ in range(5000)
    }
)
FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is"]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash kept fingerprint component words hashes start key size part point cell topic n_tokens sampled host path"
    " rule score count salt paragraphs starts spans first"
).split() + ["a.b", "two words"]


def prose(rng, num_words):
    """Generate a text of ``num_words`` random words, about a third of which are function words."""
    return " ".join(
        rng.choice(FUNCTION_WORDS if rng.random() < 0.33 else VOCABULARY)
        for _ in range(num_words)
    )


def edited(rng, text, *places):
    """Return ``text`` with the words at the given indices replaced by random ones."""
    words = text.split(" ")
    for index in places:
        words[index] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from ``(id, text[, lang, source])`` tuples or texts, which use their index as ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_df(
        spark,
        TABLE_SCHEMAS["documents"],
        [(*row, "en", "web")[:4] for row in rows_with_ids],
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def records(df):
    return df.toArrow().to_pylist()


def assert_matches_corpus_sql(actual_df, query, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert_same_rows(collect_tuples(actual_df.select(columns)), expected)
