"""JDBC access to the relational database that serves the data marts."""

import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from threading import Lock
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from forecourt.workspace import materialize

_JDBC_SETTINGS_PREFIX = "spark.forecourt.jdbc."
_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_MAX_WRITE_ATTEMPTS = 2
# Histogram bins used to choose partition boundaries. Most prices are low, so equal-width ranges would be skewed.
_NUM_BANDS = 1024
# Derby can deadlock on its catalog when several tables are created or renamed concurrently.
_DERBY_LOCK = Lock()


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options, such as `user`, `password` and `numPartitions`.

    Writing a table creates an index on each of the `indexed` columns it contains.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    indexed: Sequence[str] = ("price",)

    @classmethod
    def from_session(
        cls, spark: SparkSession, url: str | None = None
    ) -> "Database | None":
        """Create an instance from the `spark.forecourt.jdbc.*` settings, or return None if there is no URL."""
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(_JDBC_SETTINGS_PREFIX): value
            for key, value in settings
            if key.startswith(_JDBC_SETTINGS_PREFIX)
        }
        configured_url = options.pop("url", None)
        return cls(url or configured_url, options) if url or configured_url else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Return an embedded Derby database in `folder`. For local sessions only, as other processes can't access it."""
        location = urlparse(folder)
        if location.scheme not in ("", "file"):
            raise ValueError(
                f"An embedded database can't live in {folder}. Set {_JDBC_SETTINGS_PREFIX}url."
            )
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:{location.path};create=true")

    def replace(self, table: str, df: DataFrame) -> int:
        """Create or replace `table` and return its row count.

        Rows are written to a staging table, which is swapped in within a single transaction. On databases with
        transactional DDL, readers see either the old or the new version, and a failure leaves the old one intact.
        A task that fails just after committing inserts duplicates when it is retried. A row count check
        detects this, and the staging table is then rewritten.
        """
        df = materialize(df)
        expected_count = df.count()
        with _DERBY_LOCK if self._is_derby() else nullcontext():
            self._swap_in(table, df, expected_count)
        return expected_count

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read `table`. If `split_by` names an integer column, range-partition the read on it across connections."""
        if not split_by:
            return self._reader(spark).option("dbtable", table).load()
        predicates = self._even_ranges(
            spark, table, self._dialect(spark).quoteIdentifier(split_by)
        )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._all_options()
        )

    def _swap_in(self, table: str, df: DataFrame, expected_count: int) -> None:
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        index_columns = map(
            self._dialect(spark).quoteIdentifier,
            (name for name in self.indexed if name in df.columns),
        )
        index_statements = [
            f"CREATE INDEX {_unqualified_name(staging_table)}_{i} ON {staging_table} ({column})"
            for i, column in enumerate(index_columns)
        ]
        rename_template = (
            "RENAME TABLE {} TO {}"
            if self._is_derby()
            else "ALTER TABLE {} RENAME TO {}"
        )
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                df.write.format("jdbc").options(
                    **self._all_options(), dbtable=staging_table
                ).save(mode="overwrite")
                if (
                    actual_count := self._count(spark, staging_table)
                ) == expected_count:
                    self._execute(spark, *index_statements)
                    self._execute(
                        spark,
                        rename_template.format(staging_table, _unqualified_name(table)),
                        dropping=table,
                    )
                    return
            raise RuntimeError(
                f"{table} got {actual_count} rows instead of {expected_count}."
            )
        except Exception:
            self._execute(spark, dropping=staging_table)
            raise

    def _even_ranges(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Build predicates that split the table into partitions of similar size. Each row matches exactly one."""
        low, high = self._query(
            spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        ).first()
        num_partitions = int(self._all_options()["numPartitions"])
        if low == high or num_partitions == 1:
            return ["1 = 1"]
        bin_width = (high - low) // _NUM_BANDS + 1
        bin_query = f"SELECT FLOOR(({column} - ({low})) / {bin_width}) AS band FROM {table} WHERE {column} IS NOT NULL"
        histogram_df = self._query(
            spark, f"SELECT band, COUNT(*) AS n FROM ({bin_query}) banded GROUP BY band"
        )
        bins, counts = zip(*sorted(histogram_df.collect()))
        cumulative_counts = list(accumulate(counts))
        boundary_bins = {
            bins[
                bisect_left(
                    cumulative_counts, cumulative_counts[-1] * i / num_partitions
                )
            ]
            for i in range(1, num_partitions)
        }
        boundaries = sorted(
            low + (int(bin_index) + 1) * bin_width for bin_index in boundary_bins
        )
        range_predicates = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        )
        return [
            f"{column} IS NULL",
            f"{column} < {boundaries[0]}",
            *range_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _execute(
        self, spark: SparkSession, *statements: str, dropping: str | None = None
    ) -> None:
        """Run the statements in one transaction, first dropping the table named by `dropping` if it exists."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        # Spark requires a table name to open a connection.
        settings = {**self._all_options(), "dbtable": dropping or "none"}
        options = jdbc.JdbcOptionsInWrite(spark._jvm.PythonUtils.toScalaMap(settings))
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            if dropping and jdbc.JdbcUtils.tableExists(connection, options):
                statements = f"DROP TABLE {dropping}", *statements
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _count(self, spark: SparkSession, table: str) -> int:
        return self._query(spark, f"SELECT COUNT(*) AS n FROM {table}").first()[0]

    def _query(self, spark: SparkSession, statement: str) -> DataFrame:
        return self._reader(spark).option("query", statement).load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self._all_options())

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _all_options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "url": self.url}


def _unqualified_name(table: str) -> str:
    """Return the table name without its schema prefix."""
    return table.rpartition(".")[2]
