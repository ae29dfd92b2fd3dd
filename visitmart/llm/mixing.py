"""Data mixing to target weights by iterative proportional fitting (Deming and Stephan 1940).

Tokens are aggregated per cell (a combination of source, language and topic). Cell sampling rates are raked to each
target marginal in turn until convergence, and each document is then sampled at its cell's rate. Iteration runs only
on the aggregated cell table and uses built-in functions throughout.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    least,
    lit,
    lower,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from visitmart.functions.planning import collection_literal
from visitmart.llm import corpus
from visitmart.llm.topics import keyword_topic
from visitmart.operators.joins import Lookup
from visitmart.workspace import cleaned_up, materialize, new_output_path

SWEEPS_PER_CHECK = 3
# The rate of a value that cannot meet its target grows every iteration. Far above 1, it can safely be capped.
MAX_SAMPLING_RATE = 1e12
# Maximum cell count for window aggregation, where one task sums all cells of a value. This can be exceeded when every
# website is its own source.
MAX_WINDOW_CELLS = 1_000_000
_RANDOM_BITS = 53

# Adds a ``total`` column: the sum of an amount over all cells with the same value in the named column.
_GroupTotalFn = Callable[[DataFrame, str, Column], DataFrame]


@dataclass(frozen=True)
class Target:
    """The target token distribution for one column, normalized to sum to 1 over the observed values.

    A value's weight is ``weights[value]`` (``default`` if unlisted or null) times its token count raised to
    ``exponent``. An exponent of 0 sets shares directly, 1 preserves the observed shares, and values between flatten them.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("Target weights cannot be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        explicit_weight = try_element_at(
            collection_literal(dict(self.weights), "map<string,double>"),
            value.cast("string"),
        )
        return coalesce(explicit_weight, lit(self.default)) * F.pow(
            tokens, self.exponent
        )


TRAINING_MIX = {
    "topic": Target(exponent=0.9),
    "lang": Target({"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}, default=0.01),
    "source": Target(),
}
TRAINING_SHARE = 0.5


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-3,
    max_iterations: int = 60,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` (a struct of the target columns) with positive ``tokens``.

    Probabilities are capped at 1, so a value with too few tokens is fully sampled and the others cover the shortfall.
    Fitting stops once an iteration changes less than a ``tolerance`` fraction of the expected sample. If targets
    conflict, the last one takes precedence.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must lie above 0 and at most at 1")
    probability = least("rate", lit(1.0))
    expected_tokens = col("tokens") * probability
    relative_change = try_divide(
        F.sum(F.abs(expected_tokens - col("before"))), F.sum(expected_tokens)
    )
    output_path = new_output_path(cells.sparkSession, "probabilities")
    with cleaned_up(cells.sparkSession):
        cells = materialize(cells)
        with_total = (
            _with_total_by_window
            if cells.count() <= MAX_WINDOW_CELLS
            else _with_total_by_lookup
        )
        state = _with_token_targets(cells, targets, token_share, with_total).withColumn(
            "rate", lit(float(token_share))
        )
        for iteration in range(1, max_iterations + 1):
            state = state.withColumn("before", expected_tokens)
            for i, name in enumerate(targets):
                correction = zeroifnull(try_divide(col("goals")[i], col("total")))
                rate = least(col("rate") * correction, lit(MAX_SAMPLING_RATE))
                state = (
                    with_total(state, name, expected_tokens)
                    .withColumn("rate", rate)
                    .drop("total")
                )
            if iteration % SWEEPS_PER_CHECK == 0:
                state = materialize(state)
                if (state.agg(relative_change).first()[0] or 0) < tolerance:
                    break
        return materialize(
            state.select("cell", probability.alias("probability")), output_path
        )


def _with_total_by_window(cells: DataFrame, name: str, amount: Column) -> DataFrame:
    return cells.withColumn(
        "total", F.sum(amount).over(Window.partitionBy(col("cell")[name]))
    )


def _with_total_by_lookup(cells: DataFrame, name: str, amount: Column) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    keyed_cells = materialize(
        cells.withColumn("value", struct(col("cell")[name].alias("held")))
    )
    totals = materialize(keyed_cells.groupBy("value").agg(F.sum(amount).alias("total")))
    return Lookup.measure(totals, "value").join(keyed_cells).drop("value")


def _with_token_targets(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    with_total: _GroupTotalFn,
) -> DataFrame:
    """Add a ``goals`` array with the target token count for the cell's value in each target column."""
    for i, name in enumerate(targets):
        cells = with_total(cells, name, col("tokens")).withColumnRenamed(
            "total", f"supply_{i}"
        )
    marginals_df = materialize(cells)
    marginals = [col(f"supply_{i}") for i in range(len(targets))]
    weights = [
        target.weight(col("cell")[name], tokens)
        for (name, target), tokens in zip(targets.items(), marginals)
    ]
    # Prorate each value's weight across its cells by token count, so that summing over cells counts it once.
    weight_sums = [
        F.sum(weight * col("tokens") / tokens)
        for weight, tokens in zip(weights, marginals)
    ]
    tokens, *totals = marginals_df.agg(F.sum("tokens"), *weight_sums).first()
    token_targets = [
        weight * (token_share * tokens / total if total else 0.0)
        for weight, total in zip(weights, totals)
    ]
    return marginals_df.select("cell", "tokens", array(token_targets).alias("goals"))


def sample_profiles(
    profiles: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TRAINING_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Sample about ``token_share`` of all tokens to match ``targets``, which is keyed by column name.

    Returns ``doc_id``, ``text_hash``, ``n_tokens`` and the target columns from ``profiles``, plus each row's
    ``probability`` and a ``sampled`` flag. Sampling is without replacement and depends only on the document key and
    ``seed``, so it is deterministic across retries and duplicate rows get the same result. Null is treated as its own
    category. Rows without tokens are never sampled. Empty input returns no rows.
    """
    columns = [*corpus.DOCUMENT_KEY, *targets, "n_tokens"]
    keyed_profiles = materialize(profiles.select(columns)).withColumn(
        "cell", struct(*targets)
    )
    has_tokens = col("n_tokens") > 0
    cells = (
        keyed_profiles.filter(has_tokens)
        .groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    joined_df = Lookup.measure(rake(cells, targets, token_share), "cell").join(
        keyed_profiles, "left"
    )
    probability = when(has_tokens, col("probability")).otherwise(0.0)
    uniform_hash = (
        shiftrightunsigned(xxhash64(*corpus.DOCUMENT_KEY, lit(seed)), 64 - _RANDOM_BITS)
        / 2.0**_RANDOM_BITS
    )
    return joined_df.select(
        *columns,
        probability.alias("probability"),
        (uniform_hash < probability).alias("sampled"),
    )


def build_document_profiles(docs: DataFrame) -> DataFrame:
    """Build the input for :func:`sample_profiles`, counting words as tokens and assigning topics by keyword."""
    words = array_remove(split(lower(coalesce("text", lit(""))), r"\s+"), "").alias(
        "words"
    )
    return docs.select(*corpus.document_key_columns(), "source", "lang", words).select(
        *corpus.DOCUMENT_KEY,
        "source",
        "lang",
        keyword_topic(col("words")).alias("topic"),
        size("words").cast("long").alias("n_tokens"),
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TRAINING_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Return the original rows selected by :func:`sample_profiles` for targets on ``source``, ``lang`` and ``topic``."""
    return corpus.only(
        docs,
        sample_profiles(
            build_document_profiles(docs), targets, token_share, seed
        ).filter("sampled"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the training mix, and whether it was sampled."""
    return sample_profiles(
        build_document_profiles(corpus.read_corpus(spark, data_dir)), TRAINING_MIX
    ).drop("text_hash")
