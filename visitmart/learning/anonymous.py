"""Probabilistic identity resolution for shop events and web records that the mart drops because they have no uid.

Visitors are anonymous for entire sessions, so their identity cannot be recovered from the same source. Two other
signals are used. Clients have stable preferences for *topics* (shop categories and sites). They also tend to visit
the shop soon after browsing the web, so activity in one source makes activity in the other more likely.

A record's match keys (the ``clue`` column) are its (hour, topic) pairs. The top candidate per key is found by
aggregation, which avoids pairing records with every candidate. The signal is weak and degrades as the number of
clients grows, so consumers should weight or filter the links by ``confidence``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    isnull,
    lit,
    struct,
    try_add,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from visitmart.functions.labels import normalize_label
from visitmart.functions.times import HOUR_MS, MINUTE_MS, time_bucket
from visitmart.functions.urls import url_site
from visitmart.operators.events import all_not_null
from visitmart.operators.joins import Lookup
from visitmart.sources.tables import read_tables
from visitmart.workspace import materialize

# Typical lag between a web visit and the shop session that follows it.
WEB_TO_SHOP_LAG_MS = 35 * MINUTE_MS

_RECORD_KEY = ["source", "record_id"]


def _match_key() -> Column:
    return concat(col("hour").cast("string"), lit(" "), "topic").alias("clue")


def _extract_observations(events: DataFrame, weblogs: DataFrame) -> DataFrame:
    """Return the distinct (hour, topic) pairs per ``uid``, or per ``record_id`` for anonymous records.

    Web timestamps are shifted so that a visit and the following shop session usually fall in the same hour. Web
    records have no ID, so a hash of their visits serves as a surrogate key.
    """
    shop = events.select(
        lit("shop"),
        "doc_id",
        "uid",
        time_bucket("timestamp", HOUR_MS),
        normalize_label("category"),
    )
    visits = weblogs.withColumn("record_id", xxhash64("visits")).select(
        "record_id", "uid", inline_outer("visits")
    )
    web_hour = time_bucket(try_add("timestamp", lit(WEB_TO_SHOP_LAG_MS)), HOUR_MS)
    web = visits.select(lit("web"), "record_id", "uid", web_hour, url_site(col("url")))
    observations = shop.union(web).toDF(*_RECORD_KEY, "uid", "hour", "topic")
    record_id = when(isnull("uid"), col("record_id"))
    topic = concat("source", lit(" "), "topic")
    return observations.withColumns({"record_id": record_id, "topic": topic}).distinct()


def _compute_hourly_presence(identified: DataFrame) -> DataFrame:
    """Compute the ``in_shop`` and ``in_web`` activity flags per ``uid`` and ``hour``."""
    flags = [
        bool_or(col("source") == source).alias(f"in_{source}")
        for source in ("shop", "web")
    ]
    return identified.groupBy("uid", "hour").agg(*flags)


def _compute_topic_preferences(
    identified: DataFrame, presence: DataFrame, profiles: DataFrame, num_hours: int
) -> DataFrame:
    """Compute the topic ``share`` and activity rate (``habit``) per client, ``source`` and ``topic``.

    The activity rate is the fraction of hours in which the client is active in the source. Shares are downweighted
    for highly active clients: a nearly always active account is shared or a bot, so its presence carries little signal.
    """
    active_hours = presence.groupBy("uid").agg(
        count_if("in_shop").alias("shop"),
        count_if("in_web").alias("web"),
        count("*").alias("either"),
    )
    # Count only repeat visits, since a single observation does not indicate a preference.
    share = (col("count") - 1) / F.sum("count").over(
        Window.partitionBy("uid", "source")
    )
    preferences = (
        identified.groupBy("uid", "source", "topic")
        .count()
        .withColumn("share", share)
        .filter("share > 0")
    )
    activity_rate = (
        when(col("source") == "shop", col("shop")).otherwise(col("web")) / num_hours
    )
    weighted_share = col("share") * F.pow(1 - col("either") / num_hours, 2)
    clients = preferences.join(active_hours.join(profiles, "uid", "left_semi"), "uid")
    return clients.select(
        "uid",
        "source",
        "topic",
        weighted_share.alias("share"),
        activity_rate.alias("habit"),
    )


def _top_candidate(rate: Column) -> Column:
    """Return an aggregate expression selecting the highest ``rate`` and its ``uid``."""
    return F.max(struct(rate.alias("rate"), "uid"))


def _find_baseline_candidates(
    observations: DataFrame, preferences: DataFrame, num_hours: int
) -> DataFrame:
    """Return each topic's overall hourly rate (``usual_rate``) and the client with the highest baseline rate."""
    traffic = observations.groupBy("topic").agg(
        (count("*") / num_hours).alias("usual_rate")
    )
    candidates = preferences.groupBy("topic").agg(
        _top_candidate(col("share") * col("habit")).alias("usual_best")
    )
    return traffic.join(candidates, "topic")


def _find_cooccurring_candidates(
    presence: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return each match key's ``extra_rate`` and top candidate among clients active in the other source that hour.

    Their activity rate is increased by the cross-source co-occurrence rate observed for identified users.
    """
    overlap_count = count_if(col("in_shop") & col("in_web"))
    overlap_rates = [
        zeroifnull(try_divide(overlap_count, count_if(flag)))
        for flag in ("in_web", "in_shop")
    ]
    p_shop_given_web, p_web_given_shop = presence.agg(*overlap_rates).collect()[0]
    is_shop = col("source") == "shop"
    share = col("share")
    uplift = when(is_shop, p_shop_given_web).otherwise(p_web_given_shop)
    # Collect hours per client and repartition preferences before exploding them to avoid skew. A shared account's
    # many match keys are then generated across many tasks and partially aggregated before the shuffle.
    hour_lists = [
        collect_list(when(col(flag), col("hour"))).alias(flag)
        for flag in ("in_web", "in_shop")
    ]
    other_source_hours = (
        when(is_shop, col("in_web")).otherwise(col("in_shop")).alias("hours")
    )
    with_hours = preferences.join(
        presence.groupBy("uid").agg(*hour_lists), "uid"
    ).select(*preferences.columns, other_source_hours)
    exploded = with_hours.repartition("uid", "topic").withColumn(
        "hour", explode("hours")
    )
    best_candidate = _top_candidate(share * (col("habit") + uplift)).alias(
        "timely_best"
    )
    return exploded.groupBy(_match_key()).agg(
        F.sum(share * uplift).alias("extra_rate"), best_candidate
    )


def _select_best_match(candidates: DataFrame) -> DataFrame:
    """Reduce one ``uid`` and probability (``chance``) per match key to one ``uid`` and ``confidence`` per record."""
    # Round so that floating-point summation order does not affect tie-breaking.
    total = F.round(F.sum("chance"), 9).alias("total")
    scores = candidates.groupBy(*_RECORD_KEY, "uid").agg(
        total, count("*").alias("clues")
    )
    best_match = F.max(struct("total", "uid"))
    return scores.groupBy(_RECORD_KEY).agg(
        best_match.uid.alias("uid"),
        (best_match.total / F.sum("clues")).alias("confidence"),
    )


def link_anonymous_records(
    events: DataFrame, weblogs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Link each shop event and distinct web record without a uid to its most likely client.

    Each match key's candidate is the client who generates it at the highest rate, with a probability equal to their
    share of the total rate. A record is linked to the client with the highest mean probability over its match keys,
    returned as ``confidence``. Both ``confidence`` and ``uid`` are null if no client has a preference for any of the
    record's topics.
    """
    observations = materialize(_extract_observations(events, weblogs))
    identified = observations.filter(all_not_null("uid", "hour", "topic"))
    presence = materialize(_compute_hourly_presence(identified))
    # Smooth with one extra day so that a short history does not make every client appear always active.
    num_hours = presence.select("hour").distinct().count() + 24
    preferences = materialize(
        _compute_topic_preferences(identified, presence, profiles, num_hours)
    )

    baseline = Lookup.measure(
        materialize(_find_baseline_candidates(observations, preferences, num_hours)),
        "topic",
    )
    cooccurring = Lookup.measure(
        materialize(_find_cooccurring_candidates(presence, preferences)), "clue"
    )
    candidates = cooccurring.join(
        baseline.join(
            observations.filter(isnull("uid")).select(
                *_RECORD_KEY, "topic", _match_key()
            ),
            "left",
        ),
        "left",
    )
    best_candidate = greatest("usual_best", "timely_best")
    probability = best_candidate.rate / (col("usual_rate") + zeroifnull("extra_rate"))
    return _select_best_match(
        candidates.select(
            *_RECORD_KEY, best_candidate.uid.alias("uid"), probability.alias("chance")
        )
    )


def anonymous_visit_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the anonymous shop events and web records that the mart drops to likely clients."""
    return link_anonymous_records(
        *read_tables(spark, data_dir, "shop_visits", "weblogs", "client_profiles")
    )
