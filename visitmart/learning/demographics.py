"""Predict gender and age band from user behaviour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from visitmart.functions.labels import AGE_BANDS
from visitmart.learning.category_model import (
    CategoryModel,
    build_category_features,
    build_user_features,
)
from visitmart.learning.training import is_held_out
from visitmart.operators.visits import (
    filter_identified_users,
    parse_weblog_lines,
    site_visits,
    web_column_lookup,
)
from visitmart.operators.wide import count_cells
from visitmart.plans.mart import MartSources, web_hits
from visitmart.sources.batch_log import BatchLog
from visitmart.sources.tables import read_tables, stream_table
from visitmart.streaming.runtime import StreamRun, create_available_now_run
from visitmart.workspace import cached, new_output_path

GENDERS = ("M", "F")


def _get_gender_labels(profiles: DataFrame) -> DataFrame:
    return profiles.filter(col("gender").isin(*GENDERS)).select("uid", "gender")


def _with_predicted_gender(scored: DataFrame) -> DataFrame:
    with_p_female = scored.withColumn(
        "p_female", col("probabilities")[GENDERS.index("F")]
    ).drop("probabilities")
    return with_p_female.withColumn(
        "predicted", when(col("p_female") >= 0.5, "F").otherwise("M")
    )


def _train_and_score(
    hits: DataFrame, users: DataFrame, label_col: str, classes: Sequence[str]
) -> DataFrame:
    """Train without the holdout set, then return all ``users`` with ``held_out`` and class ``probabilities``."""
    user_features, columns = build_user_features(
        hits, users.withColumn("held_out", is_held_out("uid", label_col))
    )
    return CategoryModel.fit(
        user_features.filter(~col("held_out")), columns, label_col, classes
    ).score(user_features)


def predict_gender(
    weblogs: DataFrame, domains: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the registered ``gender``, ``held_out``, ``p_female`` and ``predicted`` for each uid with a web visit."""
    visitors = (
        filter_identified_users(weblogs)
        .filter(size("visits.timestamp") > 0)
        .select("uid")
        .distinct()
    )
    users = visitors.join(_get_gender_labels(profiles), "uid", "left")
    return _with_predicted_gender(
        _train_and_score(web_hits(weblogs, domains), users, "gender", GENDERS)
    )


def gender_from_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gender classifier on site visits and score every identified visitor in the web logs."""
    return predict_gender(
        *read_tables(spark, data_dir, "weblogs", "domain_categories", "client_profiles")
    )


def predict_age_band(sources: MartSources) -> DataFrame:
    """Return each client's predicted age band, its probability, and the registered band with nulls imputed."""
    scored = _train_and_score(
        sources.hits(),
        sources.clients().select("uid", "age_cat"),
        "age_cat",
        list(AGE_BANDS),
    )
    confidence = array_max("probabilities")
    predicted = element_at(
        lit(list(AGE_BANDS)), array_position("probabilities", confidence).cast("int")
    )
    scored = scored.withColumns({"predicted": predicted, "confidence": confidence})
    return scored.drop("probabilities").withColumn(
        "filled_age_cat", coalesce("age_cat", "predicted")
    )


def age_band_from_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age bands from shop and web behaviour to impute missing values in the mart."""
    return predict_age_band(MartSources.in_folder(spark, data_dir))


def train_gender_model(
    weblogs: DataFrame, domains: DataFrame, profiles: DataFrame, model_dir: str
) -> None:
    """Train a gender classifier on the web visits of registered clients and save the model."""
    user_features, columns = build_user_features(
        web_hits(weblogs, domains), _get_gender_labels(profiles)
    )
    CategoryModel.fit(user_features, columns, "gender", GENDERS).save(
        weblogs.sparkSession, model_dir
    )


def open_score_log(path: str) -> BatchLog:
    """Open the scoring stream's output log, which has one row per scored line."""
    return BatchLog(
        path,
        StructType.fromDDL(
            "line_id long, uid string, p_female double, predicted string"
        ),
    )


def serve_gender_scores(
    lines: DataFrame,
    run: StreamRun,
    score_log: BatchLog,
    model_dir: str,
    domains: DataFrame,
) -> StreamingQuery:
    """Use a saved model to score each incoming web log line that is a JSON object, based only on that line's visits."""
    model = CategoryModel.load(lines.sparkSession, model_dir)
    column_lookup = web_column_lookup(domains)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as records:
            counts = count_cells(
                column_lookup.join(site_visits(records, "line_id")), "line_id"
            )
            line_features = build_category_features(
                counts, records.drop("visits"), model.columns, "line_id"
            )
            score_log.append(
                _with_predicted_gender(model.score(line_features)), batch_id
            )

    run.check_output(lines.sparkSession, score_log.path)
    return run.start(parse_weblog_lines(lines.select("line_id", "line")), score_batch)


def stream_gender_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical web logs, then score new records as a stream, including anonymous ones."""
    weblogs, domains, profiles = read_tables(
        spark, data_dir, "weblogs", "domain_categories", "client_profiles"
    )
    model_dir = new_output_path(spark, "gender-model")
    score_log = open_score_log(new_output_path(spark, "gender-scores"))
    train_gender_model(weblogs, domains, profiles, model_dir)
    lines = stream_table(spark, data_dir, "weblog_lines")
    serve_gender_scores(
        lines, create_available_now_run(spark), score_log, model_dir, domains
    ).awaitTermination()
    return score_log.read(spark).drop("batch_id")
