"""URL filtering by explicit rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates from trusted hosts along their outlinks (Gyöngyi, Garcia-Molina and Pedersen 2004). Distrust
propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj 2006). Both are personalised
PageRank over the host graph, implemented with built-in Spark functions only.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    stack,
    struct,
    translate,
    when,
    zeroifnull,
)

from visitmart.llm import corpus
from visitmart.llm.lanes import Lanes
from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize, scratch_dir

ALLOW, BLOCK = "allow", "block"
SCORE_KINDS = ("trust", "distrust")
STEPS_PER_CHECK = 6

_ROUTE_KEY = ["kind", "host", "lane"]
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Captures a link's target host. Comments, scripts and styles match without capturing, so links in them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+))"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase ``host`` and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# A host is a distrust seed if its name contains one of these as a whole word.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    max_distrust: float = 0.4,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (the first listed on a tie), the ``verdict``,
    and the host's ``trust`` and ``distrust``. A page matching no rule is blocked if its host's distrust exceeds its
    trust by more than ``max_distrust``. A host's seed trust and distrust are the fractions of its pages that the rules
    allow and block, or 0 and 1 if its name contains one of the ``blocked_words``.

    A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and is allowed. Null HTML
    has no links. Duplicate rows are each classified, while duplicate links count once. Empty input returns no rows.
    """
    parsed_urls = pages.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    )
    with_rules = parsed_urls.withColumn("fitting", _longest_matching_rule(rules))
    reputation = host_reputation(
        host_links(pages), _compute_seed_scores(with_rules, blocked_words)
    )
    scored = (
        Lookup.measure(reputation, "host")
        .join(with_rules, "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    reputation_verdict = when(
        col("distrust") - col("trust") > max_distrust, BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fitting.rule", verdict, "trust", "distrust"
    )


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _compute_seed_scores(
    pages_with_rules: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    def verdict_ratio(verdict: str) -> Column:
        return count_if(col("fitting.verdict") == verdict) / count("*")

    pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        col("host").rlike(f"(?<![a-z])({pattern})(?![a-z])") if pattern else lit(False)
    )
    ratios = pages_with_rules.groupBy("host").agg(
        verdict_ratio(ALLOW).alias("allowed"), verdict_ratio(BLOCK).alias("blocked")
    )
    return ratios.select(
        "host",
        when(has_blocked_word, 0.0).otherwise(col("allowed")).alias("trust"),
        when(has_blocked_word, 1.0).otherwise(col("blocked")).alias("distrust"),
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph, excluding self-loops."""
    targets = explode(
        array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    ).alias("target")
    links = pages.select("url", targets).filter("target != ''")
    edges = links.select(
        _host().alias("source"), _ascii_lower("target").alias("target")
    )
    return edges.filter("source NOT IN ('', target)").distinct()


def host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from seed hosts over distinct ``links``. Unreached hosts are omitted.

    A host's score is its seed plus ``damping`` times its inflow, with each host splitting its score evenly across its
    edges. This is personalised PageRank scaled to seeds of 1 rather than normalised to sum to 1, so thresholds are
    independent of graph size. The total underestimate is at most ``tolerance`` times the sum of the seeds.
    """
    with scratch_dir(links.sparkSession) as tmp_dir:
        edges = _build_propagation_edges(materialize(links, f"{tmp_dir}/links"))
        salting = Lanes.count(edges, "host")
        transitions = materialize(
            _build_transitions(edges, salting, damping), f"{tmp_dir}/routes"
        )
        seed_scores = seeds.unpivot("host", list(SCORE_KINDS), "kind", "score").filter(
            "score > 0"
        )
        deltas = [
            materialize(
                seed_scores.withColumn("moving", col("score")), f"{tmp_dir}/seeds"
            )
        ]
        residual = _total_residual(deltas[0])
        max_residual = tolerance * (1 - damping) / damping * residual
        while residual > max_residual:
            deltas.append(
                materialize(
                    _propagate_scores(deltas[-1], transitions, salting),
                    f"{tmp_dir}/wave-{len(deltas)}",
                )
            )
            residual = _total_residual(deltas[-1])
        scores = [
            F.sum(when(col("kind") == kind, col("score")).otherwise(0.0)).alias(kind)
            for kind in SCORE_KINDS
        ]
        return materialize(
            reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*scores)
        )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build edges from ``host`` to ``next`` for each score ``kind``: forward for trust, reversed for distrust."""
    edges = stack(
        lit(2),
        lit(SCORE_KINDS[0]),
        "source",
        "target",
        lit(SCORE_KINDS[1]),
        "target",
        "source",
    )
    return links.select(edges.alias("kind", "host", "next"))


def _build_transitions(edges: DataFrame, salting: Lanes, damping: float) -> DataFrame:
    """Add a transition weight (``share``) and a salt (``lane``) to each (``kind``, ``host``, ``next``) edge.

    Each destination host also gets a self-loop with a null weight, which carries its accumulated score forward.
    """
    weights = edges.groupBy("kind", "host").agg((damping / count("*")).alias("share"))
    self_loops = edges.select(
        "kind", col("next").alias("host"), "next", lit(0).alias("lane")
    ).distinct()
    weighted_edges = salting.deal(edges, by="next").join(
        salting.repeat(weights), _ROUTE_KEY
    )
    return weighted_edges.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(
    delta: DataFrame, transitions: DataFrame, salting: Lanes
) -> DataFrame:
    """Run ``STEPS_PER_CHECK`` iterations and return the ``score`` each host gains and its residual (``moving``).

    To avoid skew, a hub's outgoing edges are salted, and its inflow is partially aggregated before the shuffle.
    """
    inflow = F.sum(col("moving") * zeroifnull("share"))
    accumulated = F.sum(when(isnull("share"), col("score")).otherwise(0.0))
    delta = delta.filter("moving > 0").withColumn("score", lit(0.0))
    for _ in range(STEPS_PER_CHECK):
        contributions = (
            salting.repeat(delta)
            .join(transitions, _ROUTE_KEY)
            .groupBy(col("next").alias("host"), "kind")
        )
        delta = contributions.agg(
            (accumulated + inflow).alias("score"), inflow.alias("moving")
        )
    return delta


def _total_residual(delta: DataFrame) -> float:
    return delta.agg(F.sum("moving")).first()[0] or 0.0


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and allow or block verdict, based on the rules or its host's reputation."""
    return classify_urls(corpus.read_corpus(spark, data_dir, "pages"))
