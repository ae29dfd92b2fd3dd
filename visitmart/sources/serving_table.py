"""A small keyed table that any Parquet reader can use."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from visitmart.sources import files
from visitmart.sources.keyed_table import KeyedTable

TABLE_FILE = "table.parquet"


@dataclass(frozen=True)
class ServingTable(KeyedTable):
    """A small table, such as one row per hour, published in full as a single visible file after every batch.

    The file is swapped by renaming, so a read that overlaps the swap must be retried. A file left by an earlier
    run is backed up in the ``_replaced`` directory.
    """

    fold_every: int = 1
    _published: set[str] = field(default_factory=set, init=False, repr=False)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch and publish the result. Replaying a batch only republishes the table."""
        super().upsert(batch_df, batch_id)
        spark = self.spark
        target = f"{self.path}/{TABLE_FILE}"
        with files.temporary_folder(
            spark, f"{self.path}/{files.STAGING_DIR}"
        ) as staging_dir:
            self.read().coalesce(1).write.parquet(f"{staging_dir}/draft")
            [file_name] = files.children(spark, f"{staging_dir}/draft")
            owns_target = target in self._published
            files.move_to_backup(
                spark,
                target,
                (
                    staging_dir
                    if owns_target
                    else f"{self.path}/{files.REPLACED_DIR}/{files.unique_name()}"
                ),
            )
            files.move(spark, f"{staging_dir}/draft/{file_name}", target)
        self._published.add(target)
