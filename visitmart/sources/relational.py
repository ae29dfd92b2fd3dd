"""Read and write relational tables over JDBC."""

import hashlib
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit, octet_length

from visitmart.frames import create_df_from_columns
from visitmart.operators.keys import DuplicateKeys
from visitmart.sources.connections import Connection, open_connection
from visitmart.sources.stores import Store
from visitmart.workspace import is_single_process

SETTING_PREFIX = "spark.visitmart.jdbc."
PASSWORD_VARIABLE = "VISITMART_JDBC_PASSWORD"

# PostgreSQL's identifier length limit, the lowest among the common databases.
MAX_NAME_BYTES = 63
MIN_KEY_LENGTH = 255
INSERT_BATCH_ROWS = 10_000
LOAD_ATTEMPTS = 3


def to_safe_column_names(names: Sequence[str]) -> list[str]:
    """Convert column names to valid, case-insensitively unique database identifiers. Safe names are unchanged."""
    name_counts = Counter(name.upper() for name in names)

    def is_safe_name(name: str) -> bool:
        has_valid_chars = name.isprintable() and '"' not in name
        return (
            has_valid_chars
            and len(name.encode()) <= MAX_NAME_BYTES
            and name_counts[name.upper()] == 1
        )

    return [name if is_safe_name(name) else _truncate_with_hash(name) for name in names]


def _truncate_with_hash(name: str) -> str:
    digest = hashlib.sha256(name.encode()).hexdigest()[:12]
    prefix = "".join(
        char for char in name if char.isprintable() and char != '"'
    ).encode()
    return (
        f"{prefix[: MAX_NAME_BYTES - len(digest) - 1].decode(errors='ignore')}_{digest}"
    )


def build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build predicates that partition a string key at ``bounds``, so that every row matches exactly one.

    ``bounds`` must be sorted in the database's collation order.
    """
    if not bounds:
        return ["1 = 1"]
    key = f'"{column}"'
    literals = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}"
        for low, high in zip(literals, literals[1:])
    ]
    return [f"{key} < {literals[0]}", *inner_ranges, f"{key} >= {literals[-1]}"]


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. ``connections`` limits how many tasks may use it concurrently."""

    url: str = field(repr=False)
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @property
    def properties(self) -> dict[str, str]:
        settings = {"driver": self.driver, "user": self.user, "password": self.password}
        return {
            "fetchsize": "10000",
            **{key: value for key, value in settings.items() if value is not None},
        }

    def table(self, name: str, options: Mapping[str, object] | None = None) -> Store:
        """Return a :class:`Store` for the table ``name``, with any additional JDBC ``options``."""
        extra_options = {key: str(value) for key, value in (options or {}).items()}
        return Store(
            "jdbc",
            None,
            {"url": self.url, "dbtable": name, **self.properties, **extra_options},
        )

    def read(
        self,
        spark: SparkSession,
        name: str,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read a table over one connection, unless ``options`` partition it."""
        return (
            spark.read.format("jdbc")
            .options(**self.table(name, options).options)
            .load()
        )

    def read_ranges(
        self,
        spark: SparkSession,
        name: str,
        column: str,
        lower: int,
        upper: int,
        ranges: int,
    ) -> DataFrame:
        """Read in parallel, range-partitioned on a numeric column. Nulls and out-of-bounds values are included."""
        read_options = {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": ranges,
        }
        return self.read(spark, name, read_options)

    def connect(self, spark: SparkSession) -> AbstractContextManager[Connection]:
        """Open a connection on the Spark driver, for statements that transfer no rows through Spark."""
        return open_connection(spark, self.url, self.properties)

    def count(self, spark: SparkSession, name: str) -> int:
        """Return a table's row count, computed in the database."""
        with self.connect(spark) as connection:
            return int(connection.value(f"SELECT COUNT(*) FROM {name}"))

    def write(
        self, df: DataFrame, name: str, replace: bool = False, key: str | None = None
    ) -> None:
        """Create the table ``name`` from ``df``. An existing table is an error unless ``replace`` is set.

        Rows are loaded into a staging table, which is renamed only after validation. A failed load thus leaves any
        existing table unchanged and does not block a retry. A string ``key`` column becomes the primary key.
        """
        with self._publishing(df.sparkSession, [name], replace) as [staging_table]:
            self._load(df, staging_table, key)

    def write_wide(
        self, df: DataFrame, name: str, key: str, replace: bool = False
    ) -> None:
        """Like :meth:`write`, for a table whose column names are derived from data.

        Unsafe column names are sanitized and truncated; the table ``<name>_columns`` maps them to the originals.
        """
        spark = df.sparkSession
        safe_names = to_safe_column_names(df.columns)
        mapping_df = create_df_from_columns(
            spark,
            "stored_name string, full_name string",
            stored_name=safe_names,
            full_name=df.columns,
        )
        with self._publishing(spark, [name, f"{name}_columns"], replace) as [
            staging_table,
            mapping_staging_table,
        ]:
            self._load(df.toDF(*safe_names), staging_table, key)
            self.table(mapping_staging_table).write(
                mapping_df.coalesce(1), "errorifexists"
            )

    def read_wide(self, spark: SparkSession, name: str, key: str) -> DataFrame:
        """Read a :meth:`write_wide` table in evenly sized primary key ranges and restore its full column names."""
        full_names = dict(self.read(spark, f"{name}_columns").collect())
        row_count = self.count(spark, name)
        num_tasks = min(self._tasks(row_count), row_count)
        query = f'SELECT "{key}" FROM {name} ORDER BY "{key}"'
        with self.connect(spark) as connection:
            offsets = [task * row_count // num_tasks for task in range(1, num_tasks)]
            bounds = [
                connection.value(
                    f"{query} OFFSET {offset} ROWS FETCH FIRST 1 ROWS ONLY"
                )
                for offset in offsets
            ]
        df = spark.read.jdbc(
            self.url,
            name,
            predicates=build_range_predicates(key, bounds),
            properties=self.properties,
        )
        return df.toDF(*[full_names[column] for column in df.columns])

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete, in one statement, the rows whose string key appears in the single-column ``keys_df``."""
        [key] = keys_df.columns
        with self._drafts(keys_df.sparkSession, [name]) as [keys_table]:
            self._load(keys_df.dropna().distinct(), keys_table, key)
            with self.connect(keys_df.sparkSession) as connection:
                connection.run(
                    f'DELETE FROM {name} WHERE "{key}" IN (SELECT "{key}" FROM {keys_table})'
                )

    def _tasks(self, row_count: int) -> int:
        return min(self.connections, 2 + row_count // INSERT_BATCH_ROWS)

    def _load(self, df: DataFrame, name: str, key: str | None) -> None:
        """Load ``df`` into a new table.

        Each task inserts in one transaction. If its executor is lost after committing but before reporting success,
        Spark retries the task and duplicates its rows. The load therefore checks the row count and retries on mismatch.
        """
        spark = df.sparkSession
        options = {"batchsize": INSERT_BATCH_ROWS}
        if key:
            agg_exprs = F.count("*"), count_distinct(key), F.max(octet_length(key))
            row_count, distinct_keys, max_key_bytes = df.agg(*agg_exprs).collect()[0]
            if distinct_keys != row_count:
                raise DuplicateKeys(
                    f"{row_count} rows have only {distinct_keys} values of {key}"
                )
            options["createTableColumnTypes"] = (
                f"{key} VARCHAR({max(max_key_bytes or 0, MIN_KEY_LENGTH)})"
            )
            # The key has no nulls at this point. This only marks it non-nullable, so Spark declares it NOT NULL.
            df = df.withColumn(key, coalesce(key, lit("")))
        else:
            row_count = df.count()
        # Repartition rather than coalesce to preserve upstream parallelism.
        repartitioned_df = df.repartition(
            self._tasks(row_count), *([key] if key else [])
        )
        for _ in range(LOAD_ATTEMPTS):
            self.table(name, options).write(repartitioned_df, "overwrite")
            if self.count(spark, name) == row_count:
                break
        else:
            raise RuntimeError(
                f"The table does not hold the expected {row_count} rows after {LOAD_ATTEMPTS} loads"
            )
        if key:
            with self.connect(spark) as connection:
                connection.run(f'ALTER TABLE {name} ADD PRIMARY KEY ("{key}")')

    @contextmanager
    def _drafts(
        self, spark: SparkSession, beside: Sequence[str]
    ) -> Iterator[list[str]]:
        """Yield a unique staging table name in each given table's schema. Drop leftover staging tables on exit."""
        staging_tables = [
            "".join(name.rpartition(".")[:2]) + new_table_name("draft")
            for name in beside
        ]
        try:
            yield staging_tables
        finally:
            with self.connect(spark) as connection:
                connection.run(
                    *[
                        f"DROP TABLE {table}"
                        for table in staging_tables
                        if connection.has_table(table)
                    ]
                )

    @contextmanager
    def _publishing(
        self, spark: SparkSession, names: Sequence[str], replace: bool
    ) -> Iterator[list[str]]:
        """Yield staging table names, then rename the tables to ``names`` in one transaction if the block succeeds."""
        with self.connect(spark) as connection:
            existing = [name for name in names if connection.has_table(name)]
        if existing and not replace:
            raise AnalysisException(f"The table {existing[0]} already exists")
        with self._drafts(spark, names) as staging_tables:
            yield staging_tables
            with self.connect(spark) as connection:
                connection.run(
                    *[f"DROP TABLE {name}" for name in existing],
                    *map(connection.renaming, staging_tables, names),
                )


def embedded_database(spark: SparkSession) -> Database:
    """Return an in-memory Derby database inside a local session's JVM. It does not open a port."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"Executors cannot reach an in-process database; set {SETTING_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        "jdbc:derby:memory:visitmart;create=true",
        "org.apache.derby.jdbc.EmbeddedDriver",
    )


def session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.visitmart.jdbc.*``, falling back to an embedded one."""
    url, driver_class, user = (
        spark.conf.get(SETTING_PREFIX + key, None) for key in ("url", "driver", "user")
    )
    if url is None:
        return embedded_database(spark)
    return Database(url, driver_class, user, os.environ.get(PASSWORD_VARIABLE))


def new_table_name(prefix: str) -> str:
    """Generate a table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
