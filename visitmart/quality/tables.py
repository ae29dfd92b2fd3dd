"""Data quality checks for the mart's four source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    inline,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from visitmart.functions.labels import column_label
from visitmart.operators.events import all_not_null, is_buy_or_view
from visitmart.operators.keys import key_profile
from visitmart.operators.visits import filter_identified_users, site_visits
from visitmart.operators.wide import numbered
from visitmart.schemas import MART_SOURCES, SHOP_DOCUMENT, column_statuses
from visitmart.sources.tables import read_table, read_tables, table_path

SOURCE_KEYS = {
    "client_profiles": "uid",
    "shop_visits": "doc_id",
    "weblogs": "uid",
    "domain_categories": "domain",
}


def event_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` shop events with all their fields. The scan stops once the limit is reached."""
    return (
        read_table(spark, data_dir, "shop_visits")
        .select(SHOP_DOCUMENT.names)
        .limit(num_rows)
    )


def schema_report(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Report ``status``, ``null_count`` and the table's ``row_count`` for each declared or actual column."""
    renamed_df, aliases = numbered(df, keep=[])
    row_count = count("*")
    entries = []
    for name, status in column_statuses(df.schema, declared_schema).items():
        null_count = (
            lit(None).cast("bigint")
            if status == "missing"
            else row_count - count(aliases[name])
        )
        entry = lit(name).alias("column_name"), lit(status).alias("status")
        entries.append(
            struct(*entry, row_count.alias("row_count"), null_count.alias("null_count"))
        )
    return renamed_df.agg(array(entries).alias("entries")).select(inline("entries"))


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source with its declared schema and report null counts per column."""
    reports = []
    for name, declared_schema in MART_SOURCES.items():
        report = schema_report(
            spark.read.parquet(table_path(data_dir, name)), declared_schema
        )
        reports.append(report.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's row count with its distinct key count to detect potential join fan-out."""
    profiles = []
    for name, key in SOURCE_KEYS.items():
        profile = key_profile(read_table(spark, data_dir, name), key)
        profiles.append(
            profile.select(
                lit(name).alias("table_name"), lit(key).alias("key_name"), "*"
            )
        )
    return reduce(DataFrame.union, profiles)


def label_spellings(events: DataFrame, domains: DataFrame) -> DataFrame:
    """Map each raw label to its normalized column name and count the ``spellings`` that share that column."""
    event_counts = events.groupBy("category", "event_type", "item_id").count()
    item_family = when(is_buy_or_view(), col("event_type"))
    stacked_labels = stack(lit(2), lit("shop"), "category", item_family, "item_id")
    labels = event_counts.select(
        stacked_labels.alias("family", "raw_label"), "count"
    ).union(domains.select(lit("web"), "category", lit(1)))
    return (
        labels.filter(all_not_null("family", "raw_label"))
        .groupBy(
            "family",
            "raw_label",
            column_label(col("family"), "raw_label").alias("column_name"),
        )
        .agg(F.sum("count").alias("row_count"))
        .withColumn("spellings", count("*").over(Window.partitionBy("column_name")))
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category and item spellings normalize to the same mart or matrix column."""
    return label_spellings(
        *read_tables(spark, data_dir, "shop_visits", "domain_categories")
    )


def uid_coverage(
    profiles: DataFrame, events: DataFrame, weblogs: DataFrame
) -> DataFrame:
    """Count uids and their activity per combination of sources. The all-false row holds null-uid activity."""
    zero, one = lit(0), lit(1)
    source_dfs = [
        profiles.select("uid", one, zero, zero, zero),
        events.select("uid", zero, one, zero, zero),
        weblogs.select(
            "uid", zero, zero, one, zeroifnull(array_size("visits.timestamp"))
        ),
        profiles.sparkSession.range(1).select(lit(None), zero, zero, zero, zero),
    ]
    metrics = ["profiles", "shop_events", "web_records", "web_visits"]
    per_uid = reduce(DataFrame.union, source_dfs).toDF("uid", *metrics).groupBy("uid")
    per_uid = per_uid.agg(*[F.sum(name).alias(name) for name in metrics])
    metric_by_flag = {
        "in_profiles": "profiles",
        "in_shop": "shop_events",
        "in_web": "web_records",
    }
    flags = [
        (all_not_null("uid") & (col(metric) > 0)).alias(flag)
        for flag, metric in metric_by_flag.items()
    ]
    activity_totals = [
        F.sum(name).alias(name) for name in ("shop_events", "web_visits")
    ]
    return per_uid.groupBy(*flags).agg(count("uid").alias("uids"), *activity_totals)


def uid_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uid overlap across client profiles, shop events and web logs, including activity the mart cannot join."""
    return uid_coverage(
        *read_tables(spark, data_dir, "client_profiles", "shop_visits", "weblogs")
    )


def sites_without_category(weblogs: DataFrame, domains: DataFrame) -> DataFrame:
    """Return traffic from identified users for each site that has no category in the domain table."""
    per_user = (
        site_visits(filter_identified_users(weblogs)).groupBy("site", "uid").count()
    )
    traffic = per_user.groupBy("site").agg(
        F.sum("count").alias("visits"), count("*").alias("users")
    )
    category_counts = domains.groupBy(col("domain").alias("site")).agg(
        count("category").alias("categories")
    )
    share = col("visits") / per_user.agg(F.sum("count")).scalar()
    return (
        traffic.join(category_counts, "site", "left")
        .filter(zeroifnull("categories") == 0)
        .select(
            "site",
            all_not_null("categories").alias("listed"),
            "visits",
            "users",
            share.alias("visit_share"),
        )
    )


def uncategorised_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites that the mart cannot categorise, so that the domain table can be extended."""
    return sites_without_category(
        *read_tables(spark, data_dir, "weblogs", "domain_categories")
    )
