"""Item reports. Items and categories are identified by their normalised labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    min_by,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from visitmart.functions.labels import normalize_label
from visitmart.functions.times import DAY_MS, epoch_day_to_date, epoch_day, time_bucket
from visitmart.operators.events import (
    all_not_null,
    is_buy,
    is_buy_or_view,
    is_view,
    with_item,
)
from visitmart.operators.ranking import top_n_per_key
from visitmart.sources.tables import read_table


def rank_best_sellers(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` items per UTC day and category, ranked by revenue, then purchase count, then name."""
    purchases = with_item(
        events.filter(is_buy() & all_not_null("category", "timestamp"))
    )
    group_keys = epoch_day_to_date(epoch_day("timestamp")).alias(
        "event_day"
    ), normalize_label("category").alias("category")
    sales = purchases.groupBy(*group_keys, "item").agg(
        zeroifnull(F.sum("item_price")).alias("revenue"), count("*").alias("purchases")
    )
    order_by = [desc("revenue"), desc("purchases"), "item"]
    ranked = top_n_per_key(
        sales, ["event_day", "category"], order_by, top_n, "item_rank"
    )
    return ranked.select(
        "event_day", "category", "item_rank", "item", "revenue", "purchases"
    )


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three best-selling items per category and day."""
    return rank_best_sellers(read_table(spark, data_dir, "shop_visits"))


def build_price_periods(events: DataFrame) -> DataFrame:
    """Collapse each item's consecutive observed days with the same price into validity periods.

    The daily price is the most frequent price that day, with ties broken by the lowest price.
    """
    valid_events = with_item(events.filter(all_not_null("item_price", "timestamp")))
    price_counts = valid_events.groupBy(
        "item", epoch_day("timestamp").alias("day"), col("item_price").alias("price")
    ).count()
    daily_prices = price_counts.groupBy("item", "day").agg(
        min_by("price", struct(-col("count"), "price")).alias("price")
    )
    item_window = Window.partitionBy("item").orderBy("day")
    changed = ~col("price").eqNullSafe(lag("price").over(item_window))
    numbered = daily_prices.withColumn("changed", changed).withColumn(
        "period", count_if("changed").over(item_window)
    )
    periods = numbered.groupBy("item", "period", "price").agg(
        F.min("day").alias("day"), count("*").cast("int").alias("days_seen")
    )
    validity_cols = epoch_day_to_date(col("day")).alias(
        "valid_from"
    ), epoch_day_to_date(lead("day").over(item_window)).alias("valid_to")
    return periods.select("item", *validity_cols, "price", "days_seen")


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's price history from the prices recorded in its events."""
    return build_price_periods(read_table(spark, data_dir, "shop_visits"))


def build_conversion_funnel(events: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Count each item's viewers, buyers, and users who bought it at most ``within_ms`` after viewing it.

    Events are grouped into time buckets of ``within_ms``. A user converts if a bucket's last purchase is at or
    after its first view, or if its first purchase is within ``within_ms`` of the previous bucket's last view.
    This avoids joining views to purchases.
    """
    interactions = with_item(
        events.filter(is_buy_or_view() & all_not_null("uid", "timestamp"))
    )
    view_ts = when(is_view(), col("timestamp"))
    buy_ts = when(is_buy(), col("timestamp"))
    buckets = interactions.groupBy(
        "item", "uid", time_bucket("timestamp", within_ms).alias("slot")
    ).agg(
        F.min(view_ts).alias("first_view"),
        F.max(view_ts).alias("last_view"),
        F.min(buy_ts).alias("first_buy"),
        F.max(buy_ts).alias("last_buy"),
    )
    prev_view_ts = lag("last_view").over(
        Window.partitionBy("item", "uid").orderBy("slot")
    )
    is_converted = (col("last_buy") >= col("first_view")) | (
        try_subtract("first_buy", prev_view_ts) <= within_ms
    )
    user_flags = (
        buckets.withColumn("converts", is_converted)
        .groupBy("item", "uid")
        .agg(
            bool_or(all_not_null("first_view")).alias("viewers"),
            bool_or(all_not_null("first_buy")).alias("buyers"),
            bool_or("converts").alias("converted"),
        )
    )
    item_counts = user_flags.groupBy("item").agg(
        *[count_if(name).alias(name) for name in user_flags.columns[2:]]
    )
    return item_counts.withColumn("conversion", try_divide("converted", "viewers"))


def view_to_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's view-to-purchase conversion rate with a one-day conversion window."""
    return build_conversion_funnel(read_table(spark, data_dir, "shop_visits"))
