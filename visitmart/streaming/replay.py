"""Replay recorded input through a streaming job to backfill a live table from an archive or to test a restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from visitmart.sources import files
from visitmart.streaming.runtime import StreamRun
from visitmart.workspace import new_output_path, scratch_dir

Job = Callable[[DataFrame, StreamRun], StreamingQuery | Sequence[StreamingQuery]]


def assign_range_bucket(df: DataFrame, value_col: Column, num_buckets: int) -> Column:
    """Split the numeric ``value_col`` into ``num_buckets`` equal-width ranges and return each row's 0-based bucket."""
    min_value, max_value = df.agg(F.min(value_col), F.max(value_col)).collect()[0]
    if min_value is None:
        return lit(0)
    boundaries = [
        min_value + (max_value - min_value) * i // num_buckets
        for i in range(1, num_buckets)
    ]
    return sum(((value_col > boundary).cast("int") for boundary in boundaries), lit(0))


def assign_batch_by_arrival(messages: DataFrame, num_batches: int) -> Column:
    """Return each message's 0-based batch index for replaying a topic in ``num_batches`` batches in arrival order."""
    return assign_range_bucket(messages, unix_micros("arrived_at"), num_batches)


def replay(
    df: DataFrame,
    batch_col: Column,
    job: Job,
    runs: Sequence[Sequence[int]],
    as_text: str | None = None,
    after_run: Callable[[], None] | None = None,
) -> None:
    """Replay ``df`` through a streaming ``job``, with one micro-batch per value of ``batch_col``.

    ``runs`` lists the batch indexes of each run: ``[[0, 1], [2]]`` stops the job after two batches and restarts it
    from its checkpoint for the third. Batches land as files in the job's source directory, either as
    Parquet or, if ``as_text`` names a column, as plain text lines of that column.
    """
    spark = df.sparkSession
    run = StreamRun(new_output_path(spark, "checkpoint"), interval="0 seconds")
    file_format, columns = ("text", [as_text]) if as_text else ("parquet", df.columns)
    batched_df = df.select(*columns, batch_col.alias("portion"))
    reader = (
        spark.readStream.format(file_format)
        .schema(df.select(columns).schema)
        .option("lineSep", "\n")
    )
    with scratch_dir(spark) as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        source_dir = f"{temp_dir}/inbox"
        batched_df.write.partitionBy("portion").format(file_format).save(staging_dir)
        files.make_folder(spark, source_dir)
        for batch_indexes in runs:
            job_result = job(reader.load(source_dir, recursiveFileLookup=True), run)
            queries = (
                [job_result] if isinstance(job_result, StreamingQuery) else job_result
            )
            try:
                for batch_index in batch_indexes:
                    files.merge_folder(
                        spark,
                        f"{staging_dir}/portion={batch_index}",
                        f"{source_dir}/{batch_index}",
                    )
                    for query in queries:
                        query.processAllAvailable()
            finally:
                for query in queries:
                    query.stop()
            if after_run:
                after_run()
