"""Visits to external sites: flattening web logs and looking up site categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    isnull,
    transform,
    try_subtract,
    when,
)
from pyspark.sql.types import StructType

from visitmart.functions.labels import column_label, normalize_label
from visitmart.functions.payloads import parse_json, with_parsed_json
from visitmart.functions.planning import evaluate_once
from visitmart.functions.times import MINUTE_MS, time_bucket
from visitmart.functions.urls import LOOSE_WWW_PATTERN, url_site
from visitmart.operators.events import all_not_null
from visitmart.operators.joins import Lookup
from visitmart.operators.sequences import BLOCK_MS, with_previous

TRANSITION_GAP_MS = 30 * MINUTE_MS


def filter_identified_users(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``uid``."""
    return df.filter(all_not_null("uid"))


def with_parsed_record(lines: DataFrame, uid_type: str, visit_type: str) -> DataFrame:
    """Parse each raw ``line``, adding ``uid``, ``visits`` and ``is_record`` (true for a single JSON object)."""
    line = col("line")
    # A non-object element makes the typed array fail to parse. Only those lines are reparsed, element by element.
    raw_visits = parse_json(
        line, StructType.fromDDL("visits array<string>")
    ).object.visits
    reparsed_visits = transform(
        raw_visits, lambda element: from_json(element, visit_type)
    )
    visits = when(isnull("parsed.misfit"), col("parsed.object.visits")).otherwise(
        reparsed_visits
    )
    parsed = with_parsed_json(
        lines, line, StructType.fromDDL(f"uid {uid_type}, visits array<{visit_type}>")
    )
    is_record = all_not_null("parsed.whole", "parsed.object").alias("is_record")
    return parsed.select(
        *lines.columns, is_record, "parsed.object.uid", visits.alias("visits")
    )


def parse_weblog_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw ``line`` into its ``uid`` and the URLs of its ``visits``.

    Timestamps are not parsed, so an invalid one does not drop the visit. Lines that are not JSON objects are dropped.
    """
    return (
        with_parsed_record(lines, "string", "struct<url: string>")
        .filter("is_record")
        .drop("line", "is_record")
    )


def flatten_visits(weblogs: DataFrame, key: str = "uid") -> DataFrame:
    """Explode ``visits`` into one row per visit, with the record's ``key``, ``timestamp`` and ``url``."""
    return weblogs.select(key, explode("visits").alias("visit")).select(key, "visit.*")


def site_visits(
    weblogs: DataFrame, key: str = "uid", www_pattern: str = LOOSE_WWW_PATTERN
) -> DataFrame:
    """Flatten visits and replace ``url`` with ``site``, dropping visits where no site can be extracted."""
    site = evaluate_once(url_site(col("url"), www_pattern))
    return (
        flatten_visits(weblogs, key)
        .withColumn("site", site)
        .filter(all_not_null("site"))
        .drop("url")
    )


def timed_visits(weblogs: DataFrame) -> DataFrame:
    """Return the visits with a non-null ``uid``, ``timestamp`` and ``site``."""
    return site_visits(filter_identified_users(weblogs)).filter(
        all_not_null("timestamp")
    )


def count_site_transitions(weblogs: DataFrame) -> DataFrame:
    """Count direct transitions from a ``source`` site to a different ``target`` site, as ``weight``.

    Duplicate visits add no transitions, so visits are deduplicated before sorting.
    """
    order_by = ["timestamp", "site"]
    block = time_bucket("timestamp", BLOCK_MS)
    lagged = with_previous(
        timed_visits(weblogs).distinct(), ["uid"], order_by, block, carry=order_by
    )
    within_gap = try_subtract("timestamp", "previous.timestamp") <= TRANSITION_GAP_MS
    edges = (
        lagged.filter(within_gap)
        .selectExpr("previous.site AS source", "site AS target")
        .filter("source != target")
    )
    return edges.groupBy("source", "target").agg(count("*").alias("weight"))


def _categorised_domains(domains: DataFrame) -> DataFrame:
    return domains.filter(all_not_null("domain", "category")).select(
        col("domain").alias("site"), "category"
    )


def web_column_lookup(domains: DataFrame) -> Lookup:
    """Build a lookup from ``site`` to the mart's ``column_name``. Visits to a domain listed twice count twice."""
    site_columns = _categorised_domains(domains).select(
        "site", column_label("web", "category").alias("column_name")
    )
    return Lookup.measure(site_columns, "site")


def site_categories(domains: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``site`` and normalized ``category``."""
    return (
        _categorised_domains(domains)
        .withColumn("category", normalize_label("category"))
        .distinct()
    )


def first_site_category(domains: DataFrame) -> DataFrame:
    """Return the first normalized ``category`` per ``site``, in code point order."""
    return (
        _categorised_domains(domains)
        .groupBy("site")
        .agg(F.min(normalize_label("category")).alias("category"))
    )
