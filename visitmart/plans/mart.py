"""The client mart: one row per client with gender, age band and visit counts per shop and web category.

Counts are null where there is no activity. Events, visits and domain rows are not deduplicated.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_remove, col, concat, lit, size

from visitmart.functions.labels import age_band, column_label
from visitmart.functions.times import midnight_ms
from visitmart.functions.urls import LOOSE_WWW_PATTERN
from visitmart.operators import wide
from visitmart.operators.events import all_not_null, is_buy_or_view, is_before_cutoff
from visitmart.operators.keys import check_unique
from visitmart.operators.visits import (
    filter_identified_users,
    site_visits,
    web_column_lookup,
)
from visitmart.schemas import MART_SOURCES, check_schema
from visitmart.sources.relational import Database, new_table_name, session_database
from visitmart.sources.snapshots import Snapshots
from visitmart.sources.tables import read_table
from visitmart.workspace import cached, new_output_path

CLIENT_COLUMNS = ("uid", "gender", "age_cat")

# The count columns that consumers of the fixed-schema mart rely on.
DECLARED_COLUMNS = (
    "shop_audio_gear",
    "shop_camping_outdoor_kit",
    "shop_footwear",
    "shop_garden_tools",
    "shop_sailing",
    "web_do_it_yourself",
    "web_local_news",
    "web_recipes",
    "web_search_portals",
    "web_sport",
)


def client_segments(profiles: DataFrame) -> DataFrame:
    """Return each client's ``uid``, ``gender`` and ``age_cat``."""
    return profiles.select("uid", "gender", age_band(col("age")).alias("age_cat"))


def shop_hits(events: DataFrame) -> DataFrame:
    """Return ``uid`` and ``column_name`` for shop events of any type with a non-null uid and category."""
    categorised = events.filter(all_not_null("uid", "category"))
    return categorised.select(
        "uid", column_label("shop", "category").alias("column_name")
    )


def web_hits(
    weblogs: DataFrame, domains: DataFrame, www_pattern: str = LOOSE_WWW_PATTERN
) -> DataFrame:
    """Join identified users' visits to the domain lookup and return ``uid`` and ``column_name`` for each match."""
    visits = site_visits(filter_identified_users(weblogs), www_pattern=www_pattern)
    return web_column_lookup(domains).join(visits).select("uid", "column_name")


@dataclass(frozen=True)
class MartSources:
    """The four inputs of the mart, validated against their declared schemas."""

    client_profiles: DataFrame
    shop_visits: DataFrame
    weblogs: DataFrame
    domain_categories: DataFrame
    www_pattern: str = LOOSE_WWW_PATTERN

    def __post_init__(self) -> None:
        for name, schema in MART_SOURCES.items():
            check_schema(getattr(self, name), schema, name)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "MartSources":
        """Read the sources from the Parquet tables in ``data_dir``."""
        return cls(**{name: read_table(spark, data_dir, name) for name in MART_SOURCES})

    def clients(self) -> DataFrame:
        return client_segments(self.client_profiles)

    def hits(self) -> DataFrame:
        """Union shop and web activity so they share the same shuffles and the join to clients."""
        return shop_hits(self.shop_visits).union(
            web_hits(self.weblogs, self.domain_categories, self.www_pattern)
        )

    def split_at(self, cutoff_ms: int) -> tuple["MartSources", "MartSources"]:
        """Split the sources into activity before ``cutoff_ms`` and the rest, which includes null timestamps."""

        def filter_sources(before_cutoff: bool) -> MartSources:
            def in_range(timestamp: Column) -> Column:
                return (
                    is_before_cutoff(timestamp, cutoff_ms)
                    if before_cutoff
                    else ~is_before_cutoff(timestamp, cutoff_ms)
                )

            visits = F.filter("visits", lambda visit: in_range(visit.timestamp))
            events = self.shop_visits.filter(in_range(col("timestamp")))
            return replace(
                self,
                shop_visits=events,
                weblogs=self.weblogs.withColumn("visits", visits),
            )

        return filter_sources(before_cutoff=True), filter_sources(before_cutoff=False)


@contextmanager
def wide_clients(
    clients: DataFrame, hits: DataFrame, fill: int | None = None
) -> Iterator[DataFrame]:
    """Yield ``clients`` with one count column per distinct ``column_name`` in ``hits``.

    The counts are cached within the context, so collecting the column names does not rescan the activity.
    """
    with cached(wide.count_cells(hits)) as cells:
        yield wide.pivot_cells(cells, wide.column_names(cells), fill, clients)


def declared_mart(sources: MartSources, columns: Sequence[str]) -> DataFrame:
    """Build the mart with exactly the given count ``columns``, regardless of the categories in the data."""
    return sources.clients().join(
        wide.pivot_counts(sources.hits(), columns), "uid", "left"
    )


def load_mart(
    sources: MartSources, database: Database, table: str, replace_table: bool = False
) -> None:
    """Build the mart and write it to a database table. ``uid`` is validated first and becomes the primary key."""
    with wide_clients(sources.clients(), sources.hits()) as mart:
        database.write_wide(mart, table, "uid", replace_table)


def store_mart(sources: MartSources, snapshots: Snapshots, name: str) -> None:
    """Build the mart and write it as a Parquet snapshot, the baseline for later incremental refreshes."""
    with wide_clients(sources.clients(), sources.hits()) as mart:
        snapshots.write(mart, name, check=_check_unique_uids)


def upsert_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge two marts by summing their counts, keeping all clients and columns from both.

    Gender and age band come from ``fresh`` for any client present in it.
    """
    (stored, stored_aliases), (fresh, fresh_aliases) = wide.numbered(
        stored, CLIENT_COLUMNS
    ), wide.numbered(fresh, CLIENT_COLUMNS)
    names = sorted(stored_aliases | fresh_aliases)
    select_exprs = [
        f"if(fresh.uid IS NULL, stored.{name}, fresh.{name})" for name in CLIENT_COLUMNS
    ]
    for name in names:
        operands = [
            f"{side}.{aliases[name]}"
            for side, aliases in (("stored", stored_aliases), ("fresh", fresh_aliases))
            if name in aliases
        ]
        select_exprs.append(f"coalesce({' + '.join(operands)}, {', '.join(operands)})")
    joined_df = stored.alias("stored").join(
        fresh.alias("fresh"), col("stored.uid") == col("fresh.uid"), "full"
    )
    return joined_df.selectExpr(*select_exprs).toDF(*CLIENT_COLUMNS, *names)


def refresh_mart(
    new_activity: MartSources, snapshots: Snapshots, previous: str, name: str
) -> None:
    """Merge new activity into snapshot ``previous`` and write it as ``name``. A no-op if ``name`` already exists."""
    if snapshots.has(name):
        return
    if name < previous:
        raise ValueError(
            f"{name} sorts before {previous}, so the next refresh would not start from it"
        )
    stored = snapshots.read(previous)
    with wide_clients(new_activity.clients(), new_activity.hits()) as fresh:
        snapshots.write(upsert_counts(stored, fresh), name, check=_check_unique_uids)


def _check_unique_uids(mart: DataFrame) -> None:
    check_unique(mart, "uid")


def publish_and_read_cells(sources: MartSources) -> DataFrame:
    """Load the mart into a new table in the session database and read it back, one row per non-empty cell.

    A client with no counts gets one row with null ``column_name`` and ``visit_count``.
    """
    spark = sources.client_profiles.sparkSession
    database = session_database(spark)
    table = new_table_name("client_mart")
    load_mart(sources, database, table)
    cells = wide.unpivot_cells(
        database.read_wide(spark, table, "uid"), CLIENT_COLUMNS, keep_empty=True
    )
    return cells.select(*CLIENT_COLUMNS, "column_name", col("n").alias("visit_count"))


def client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart into the session database and return the stored table, one row per non-empty cell."""
    return publish_and_read_cells(MartSources.in_folder(spark, data_dir))


def client_mart_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide mart for the declared categories, so its schema is stable across runs."""
    return declared_mart(MartSources.in_folder(spark, data_dir), DECLARED_COLUMNS)


def client_mart_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 4, 30)
) -> DataFrame:
    """Snapshot the mart as of ``cutoff``, refresh it with the remaining activity and compare each cell's counts."""
    history, new_activity = MartSources.in_folder(spark, data_dir).split_at(
        midnight_ms(cutoff)
    )
    snapshots = Snapshots(spark, new_output_path(spark, "client-mart"))
    store_mart(history, snapshots, "initial")
    refresh_mart(new_activity, snapshots, "initial", "refreshed")
    cells = wide.compare_cells(
        snapshots.read("initial"), snapshots.read("refreshed"), CLIENT_COLUMNS
    )
    return cells.withColumnRenamed("n", "visit_count")


def store_client_table(sources: MartSources, snapshots: Snapshots, name: str) -> None:
    """Write the mart and user-item matrix columns as one table, filling missing counts with 0.

    All counts are pivoted together to avoid joining two wide tables.
    """
    item_events = sources.shop_visits.filter(
        is_buy_or_view() & all_not_null("uid", "item_id")
    )
    item_hits = item_events.select(
        "uid", column_label(col("event_type"), "item_id").alias("column_name")
    )
    with wide_clients(
        sources.clients(), sources.hits().union(item_hits), fill=0
    ) as table:
        snapshots.write(table, name, check=_check_unique_uids)


def family_totals(
    table: DataFrame, prefixes: Sequence[str] = ("shop", "web", "buy", "view")
) -> DataFrame:
    """Return each client's total count per column prefix and the number of nonzero count columns."""
    aliased_df, aliases = wide.numbered(table, CLIENT_COLUMNS)

    def get_nonzero_counts(prefix: str) -> Column:
        matching_aliases = [
            alias for name, alias in aliases.items() if name.startswith(f"{prefix}_")
        ]
        return array_remove(wide.cell_array(matching_aliases), 0).alias(prefix)

    def sum_counts(prefix: str) -> Column:
        return aggregate(prefix, lit(0).cast("bigint"), lambda acc, n: acc + n).alias(
            f"{prefix}_total"
        )

    counts_df = aliased_df.select(*CLIENT_COLUMNS, *map(get_nonzero_counts, prefixes))
    return counts_df.select(
        *CLIENT_COLUMNS,
        *map(sum_counts, prefixes),
        size(concat(*prefixes)).alias("nonzero_columns"),
    )


def client_mart_with_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write category and item counts as one wide client table and return the totals for each stored row."""
    snapshots = Snapshots(spark, new_output_path(spark, "client-table"))
    store_client_table(MartSources.in_folder(spark, data_dir), snapshots, "current")
    return family_totals(snapshots.read("current"))


def client_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's gender and age band, the mart columns derived from ``client_profiles``."""
    return client_segments(read_table(spark, data_dir, "client_profiles"))


def shop_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's shop counts in long format, including users without a client profile."""
    hits = shop_hits(read_table(spark, data_dir, "shop_visits"))
    return wide.count_cells(hits).withColumnRenamed("n", "visit_count")


def web_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's web counts in long format, including users without a client profile."""
    hits = web_hits(
        read_table(spark, data_dir, "weblogs"),
        read_table(spark, data_dir, "domain_categories"),
    )
    return wide.count_cells(hits).withColumnRenamed("n", "visit_count")
