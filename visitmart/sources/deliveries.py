"""Exactly-once commits of named file changes, recoverable from a failure at any step."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from visitmart.sources import files

COMMIT_LOG_DIR = "_deliveries"


@dataclass(frozen=True)
class CommitLog:
    """Tracks commits under ``root``, which must have a single writer at a time.

    A commit is written to a staging directory, marked pending, moved into place by ``publish`` and marked done.
    ``publish`` takes the staging directory and must be able to resume from wherever an earlier call stopped.
    """

    spark: SparkSession
    root: str
    publish: Callable[[str], None]

    def apply_once(self, name: str, stage: Callable[[str], None]) -> None:
        """Populate a staging directory with ``stage`` and publish it, unless ``name`` is already committed."""
        self.finish_pending()
        if files.exists(self.spark, f"{self._notes('done')}/{name}"):
            return
        with files.temporary_folder(
            self.spark, f"{self.root}/{files.STAGING_DIR}", keep_on_error=True
        ) as staging_dir:
            stage(staging_dir)
            files.write_text(
                self.spark,
                f"{self._notes('pending')}/{name}",
                staging_dir.rpartition("/")[2],
            )
            self._finish(name)

    def has_pending(self) -> bool:
        """Return whether a commit is being published or was interrupted while publishing."""
        return bool(files.children(self.spark, self._notes("pending")))

    def forget_done(self, backup_dir: str) -> None:
        """Archive the markers of completed commits, because the data they refer to is being replaced."""
        files.move_to_backup(
            self.spark, self._notes("done"), f"{backup_dir}/{COMMIT_LOG_DIR}"
        )

    def finish_pending(self) -> None:
        """Complete any interrupted commit. Later commits must build on its result."""
        for name in files.children(self.spark, self._notes("pending")):
            self._finish(name)

    def _finish(self, name: str) -> None:
        marker_path = f"{self._notes('pending')}/{name}"
        staging_dir = f"{self.root}/{files.STAGING_DIR}/{files.read_text(self.spark, marker_path)}"
        if not files.exists(self.spark, staging_dir):
            raise FileNotFoundError(
                f"The delivery {name} is unfinished, but its files in {staging_dir} are gone"
            )
        self.publish(staging_dir)
        files.make_folder(self.spark, self._notes("done"))
        files.move(self.spark, marker_path, f"{self._notes('done')}/{name}")

    def _notes(self, state: str) -> str:
        return f"{self.root}/{COMMIT_LOG_DIR}/{state}"
