"""The serving table read by dashboards and the audit: articles and their verdicts, with no primary key."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from typing import Protocol

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.errors import describe_error
from newssift.operators.skew import skew_aware_join
from newssift.schemas import SERVING_FIELDS, SERVING_SCHEMA
from newssift.sources.folders import ParquetTable, RowFilter, create_empty_df
from newssift.sources.workspace import materialize

ROWS_PER_RANGE = 1_000_000

_STAGING_ATTEMPTS = 3
# Columns that dashboards filter on. Parallel reads also rely on the publish_date index.
_INDEXED_FIELDS = ("publish_date", "source", "is_fake")
_REWRITE_KEY = ("source", "title")
# Some databases need a cast to compare long text columns. This is the longest type they all support.
_COMPARABLE_TEXT_TYPE = "VARCHAR(32000)"
_SQLSTATE_CONSTRAINT_VIOLATION = "23"

log = logging.getLogger(__name__)


class ServingTable(Protocol):
    """The serving table interface that jobs depend on."""

    def read(self) -> DataFrame:
        """Read the six serving columns of all rows."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append the six serving columns of ``df``, creating the table if needed. Idempotent per ``load_id``."""

    def checkout(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the rows to be replaced: the whole table, or at least the rows matching ``row_filter``."""

    def replace(self, checked_out_df: DataFrame, replacement_df: DataFrame) -> None:
        """Atomically replace the rows returned by :meth:`checkout`, so that an interrupted job loses no data."""


def open_serving_table(
    spark: SparkSession,
    connection: str,
    name: str = "news_articles",
    properties: Mapping[str, str] | None = None,
    rows_per_range: int | None = ROWS_PER_RANGE,
) -> ServingTable:
    """Open a JDBC table if ``connection`` is a JDBC URL, otherwise a Parquet table under that directory."""
    if connection.startswith("jdbc:"):
        return JdbcTable(spark, connection, name, properties, rows_per_range)
    return ParquetTable(spark, f"{connection}/{name}", SERVING_SCHEMA)


class JdbcTable:
    """A serving table in a SQL database.

    Tasks write to a staging table in parallel. A single transaction then inserts the staged rows and records the load
    in ``<name>_loads``, making each load atomic. ``properties`` are Spark's JDBC options.

    The table has no numeric partition column, so reads are partitioned into publish date ranges of about
    ``rows_per_range`` rows each. Pass None to skip the daily count query when doing indexed lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
        rows_per_range: int | None = ROWS_PER_RANGE,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.properties = dict(properties or {})
        self.rows_per_range = rows_per_range
        self._loads = f"{name}_loads"

    def read(self) -> DataFrame:
        """Read all rows, using one connection per publish date range."""
        predicates = publish_date_ranges(
            self._split_points() if self.rows_per_range else []
        )
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self.properties
        )
        return df.select(*SERVING_FIELDS)

    def create(self) -> None:
        """Create the table, its indexes (where supported) and its load tracking table if they do not exist."""
        self._write(create_empty_df(self.spark, SERVING_SCHEMA), self.name, "ignore")
        if self._attempt(f"DELETE FROM {self._loads} WHERE 1 = 0") is None:
            return
        for field in _INDEXED_FIELDS:
            index_name = f"{self.name.rpartition('.')[2]}_by_{field}"
            if error_message := self._attempt(
                f'CREATE INDEX {index_name} ON {self.name} ("{field}")'
            ):
                log.warning(
                    "%s has no index on %s: %s", self.name, field, error_message
                )
        self._attempt(f"CREATE TABLE {self._loads} (load_id VARCHAR(255) PRIMARY KEY)")

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append rows, creating the table if needed. Skip and return False if ``load_id`` is already committed."""
        self.create()
        load_id = load_id or uuid.uuid4().hex
        if self._has_load(load_id):
            return False
        with self._staged(
            df.select(*SERVING_FIELDS)
        ) as staging_table, self._transaction() as conn:
            load_insert = conn.prepareStatement(f"INSERT INTO {self._loads} VALUES (?)")
            load_insert.setString(1, load_id)
            try:
                load_insert.executeUpdate()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState().startswith(
                    _SQLSTATE_CONSTRAINT_VIOLATION
                ):
                    return False
                raise
            conn.createStatement().executeUpdate(self._insert_from(staging_table))
        return True

    def checkout(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Materialize all current rows in the workspace so that the database is read only once."""
        self.create()
        return materialize(self.read(), "serving-rows")

    def replace(self, checked_out_df: DataFrame, replacement_df: DataFrame) -> None:
        """Replace the rows returned by :meth:`checkout`, rewriting only the (source, title) keys whose rows changed.

        Fails and rolls back if rows were added for any of those keys since the checkout.
        """
        replacement_df = materialize(
            replacement_df.select(*SERVING_FIELDS), "serving-rows"
        )
        signed_df = replacement_df.withColumn("sign", F.lit(1)).unionByName(
            checked_out_df.withColumn("sign", F.lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*SERVING_FIELDS)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )
        keys_df = materialize(diff_df.select(*_REWRITE_KEY).distinct(), "changed-keys")
        old_df, new_df = (
            skew_aware_join(df, keys_df, _REWRITE_KEY, "semi")
            for df in (checked_out_df, replacement_df)
        )
        expected_count = old_df.count()
        with self._staged(keys_df) as keys_table, self._staged(
            new_df
        ) as staging_table, self._transaction() as conn:
            condition = " AND ".join(
                f"{_null_safe_sql(keys_table, key)} = {_null_safe_sql(self.name, key)}"
                for key in _REWRITE_KEY
            )
            delete_sql = f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {keys_table} WHERE {condition})"
            if conn.createStatement().executeLargeUpdate(delete_sql) != expected_count:
                raise RuntimeError(
                    f"{self.name} was written to while it was being rewritten; run the job again"
                )
            conn.createStatement().executeUpdate(self._insert_from(staging_table))

    def _has_load(self, load_id: str) -> bool:
        return not self._read(self._loads).filter(F.col("load_id") == load_id).isEmpty()

    def _insert_from(self, staging_table: str) -> str:
        columns = ", ".join(f'"{field}"' for field in SERVING_FIELDS)
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )

    def _split_points(self) -> list[date]:
        """Compute range boundaries from daily counts aggregated in the database, splitting high-volume days by time."""
        prefix_query = (
            f'SELECT CAST("publish_date" AS VARCHAR(10)) AS prefix FROM {self.name}'
        )
        counts_df = self._read(
            f"(SELECT prefix, COUNT(*) AS n FROM ({prefix_query}) prefixes GROUP BY prefix) counts"
        )
        daily_df = counts_df.toDF("day", "rows").withColumn(
            "day", F.col("day").try_cast("date")
        )
        splits, rows_in_range = [], 0
        for day, row_count in sorted(
            daily_df.filter(
                F.year("day").between(date.min.year, date.max.year)
            ).collect()
        ):
            if rows_in_range >= self.rows_per_range:
                splits.append(day)
                rows_in_range = 0
            rows_in_range += row_count
            num_ranges = row_count // self.rows_per_range
            splits += [
                datetime.combine(day, time.min) + timedelta(days=i / num_ranges)
                for i in range(1, num_ranges)
            ]
        return splits

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, self.properties)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write rows to a new staging table, yield its name, and drop it on exit."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self._write(df.limit(0), staging_table, "error")
        try:
            self._fill(staging_table, df)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Populate the staging table, truncating and retrying on a row count mismatch.

        A task that is lost just after committing is rerun by Spark and writes duplicate rows.
        """
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            self._write(df, staging_table, "append")
            if (
                self._read(
                    f"(SELECT COUNT(*) AS n FROM {staging_table}) staged"
                ).first()[0]
                == expected_count
            ):
                return
            self._execute(f"TRUNCATE TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}; nothing was loaded"
        )

    def _attempt(self, statement: str) -> str | None:
        """Execute a statement and return the database's error message, or None on success."""
        try:
            self._execute(statement)
        except Py4JJavaError as error:
            return describe_error(error)
        return None

    def _execute(self, statement: str) -> None:
        with self._transaction() as conn:
            conn.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        conn = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            conn.setAutoCommit(False)
            yield conn
            conn.commit()
        finally:
            conn.rollback()
            conn.close()


def publish_date_ranges(split_points: Sequence[date]) -> list[str]:
    """Build JDBC partition predicates. Every row matches exactly one, even if its publish date is null or malformed."""
    column = '"publish_date"'
    bounds = sorted({f"'{point.isoformat()}'" for point in split_points})
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
        f"{column} IS NULL",
    ]


def _null_safe_sql(table: str, field: str) -> str:
    """Build a SQL expression that encodes a text column for null-safe equality comparisons."""
    return f"""COALESCE(CAST('+' || {table}."{field}" || '+' AS {_COMPARABLE_TEXT_TYPE}), '-')"""
