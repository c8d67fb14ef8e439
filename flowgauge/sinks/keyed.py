"""Keyed tables with upsert semantics: writing an existing key replaces its row.

Each upsert writes a new *commit*, a directory that becomes visible once its commit marker exists.
Reads return the latest row per key (merge-on-read). Data files are immutable, so readers get
snapshot isolation. Every 16th commit also compacts the previous 15, every 256th the previous 255,
and so on, so a read scans at most a few dozen directories regardless of the table's age.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from flowgauge.operators.topk import get_latest_per_key
from flowgauge.session import create_local_df
from flowgauge.settings import SettingsError
from flowgauge.storage import exists, make_folder, qualify_path, replace_partitions

MERGED_AT_ONCE = 16
_COMMIT_MARKER = "_committed"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a keyed table. Rows are stored sorted by key to enable data skipping.

    If ``version`` is set, a row never replaces a higher version, regardless of arrival order.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    version: str | None = None


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def n_covered(commit: int) -> int:
    """Return the number of commits compacted into a commit's directory, including itself."""
    return (
        1
        if commit % MERGED_AT_ONCE
        else MERGED_AT_ONCE * n_covered(commit // MERGED_AT_ONCE)
    )


def get_active_commits(latest: int) -> list[int]:
    """Return the commits that make up the snapshot at commit ``latest``, oldest first."""
    return [*get_active_commits(latest - n_covered(latest)), latest] if latest else []


def _find_last_commit(spark: SparkSession, location: str, known_commit: int = 0) -> int:
    """Find the last commit by exponential search; gapless numbering from 1 avoids a listing."""
    latest, stride = known_commit, 1
    while stride:
        if exists(spark, f"{location}/commit={latest + stride}/{_COMMIT_MARKER}"):
            latest, stride = latest + stride, stride * 2
        else:
            stride //= 2
    return latest


def _build_commit_glob(location: str, commits: Sequence[int]) -> str:
    escaped = re.sub(r"[][{}*?\\]", r"\\\g<0>", location)
    return f"{escaped}/commit={{{','.join(map(str, commits))}}}"


def get_snapshot_glob(spark: SparkSession, location: str) -> str | None:
    """Return a glob for a keyed table's current snapshot, or None if there are no commits."""
    commits = get_active_commits(_find_last_commit(spark, location))
    return _build_commit_glob(location, commits) if commits else None


class KeyedTable:
    """A table under ``base_dir`` with one row per key, for a single writer and concurrent readers.

    Other jobs query it as ``name``, a view in ``namespace`` that is updated on every commit. Both
    are created if missing, and existing data is preserved. If ``namespace`` is omitted, it is
    derived from ``base_dir``.

    ``copy_to`` is a namespace in another catalog, such as a Cassandra keyspace. Upserted rows are
    replicated to its table of the same name, which is created if missing. The target store must
    itself upsert by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        base_dir: str,
        namespace: str | None = None,
        copy_to: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        base_dir = qualify_path(spark, base_dir)
        self.location = f"{base_dir}/{spec.name}"
        namespace = (
            namespace or f"flows_{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"
        )
        namespace = ".".join(map(_quote_identifier, namespace.split(".")))
        self.name = f"{namespace}.{_quote_identifier(spec.name)}"
        self.copy_name = copy_to and f"{copy_to}.{_quote_identifier(spec.name)}"
        self._last = _find_last_commit(spark, self.location)

        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_literal(base_dir)}"
        )
        if (
            qualify_path(
                spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
            )
            != base_dir
        ):
            raise SettingsError(
                f"the namespace {namespace} is not stored in {base_dir}"
            )
        self._publish("ALTER" if spark.catalog.tableExists(self.name) else "CREATE")
        if copy_to:
            self._create_copy(copy_to)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current snapshot, optionally pushing a filter down to the file scan.

        ``predicate`` is applied before deduplication, so if it matches a replaced row it must also
        match the replacement. Any predicate on the key satisfies this.
        """
        self._catch_up()
        if predicate is None:
            return self.spark.table(self.name)
        latest_df = self._newest(
            self._stored(get_active_commits(self._last)).filter(predicate)
        )
        return latest_df.filter("_stands").select(self.schema.names)

    def ends_with(self, batch_id: int) -> bool:
        """Return whether this batch wrote the last commit, in which case a retry must skip it."""
        return exists(
            self.spark, f"{self.location}/commit={self._last}/_batch_{batch_id}"
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Atomically upsert ``df``, replacing the entire stored row for each key.

        Rows where the optional ``withdrawn`` column is true are tombstones: they delete their key
        unless another row reinserts it. Returns the upserted rows.
        """
        self._catch_up()
        commit = self._last + 1
        is_live = expr("withdrawn IS NOT TRUE" if "withdrawn" in df.columns else "true")
        typed_cols = (col(field.name).cast(field.dataType) for field in self.schema)
        changes_df = df.select(*typed_cols, lit(commit).cast("long"), is_live).toDF(
            *self.schema.names, "_commit", "_stands"
        )
        if not self._write(changes_df, commit):
            return self._stored([]).select(self.schema.names)
        self._mark(commit, batch_id)
        self._last = commit
        self._publish("ALTER")
        upserted_df = self._stored([commit]).filter(f"_commit = {commit} AND _stands")
        if self.copy_name:
            upserted_df.select(
                self.spark.table(self.copy_name).columns
            ).write.insertInto(self.copy_name)
        return upserted_df.select(self.schema.names)

    def _catch_up(self) -> None:
        """Refresh the table to pick up commits made by another process."""
        latest = _find_last_commit(self.spark, self.location, self._last)
        if latest > self._last:
            self._last = latest
            self._publish("ALTER")

    def _write(self, changes_df: DataFrame, commit: int) -> bool:
        """Write a commit directory over any failed attempt. Return False if there are no rows."""
        commit_dir = f"{self.location}/commit={commit}"
        if exists(self.spark, commit_dir) and changes_df.isEmpty():
            return False
        to_compact = [
            n for n in get_active_commits(self._last) if n > commit - n_covered(commit)
        ]
        if to_compact:
            commit_df = self._newest(
                changes_df.union(self._stored(to_compact))
            ).orderBy(*self.spec.key)
        else:
            commit_df = self._newest(changes_df).sortWithinPartitions(*self.spec.key)
        replace_partitions(
            commit_df.withColumn("commit", lit(commit)), self.location, "commit"
        )
        return exists(self.spark, commit_dir)

    def _mark(self, commit: int, batch_id: int | None) -> None:
        if batch_id is not None:
            make_folder(
                self.spark, f"{self.location}/commit={commit}/_batch_{batch_id}"
            )
        make_folder(self.spark, f"{self.location}/commit={commit}/{_COMMIT_MARKER}")

    def _precedence(self) -> list[str]:
        return [*filter(None, [self.spec.version]), "_commit", "_stands"]

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.spec.key, struct(*self._precedence()))

    def _stored(self, commits: Sequence[int]) -> DataFrame:
        schema = f"{self.spec.columns}, _commit BIGINT, _stands BOOLEAN"
        if not commits:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            _build_commit_glob(self.location, commits)
        )

    def _view(self) -> str:
        """Build the snapshot SQL.

        The oldest commit holds most of the data, so unversioned tables only anti-join it on the key.
        """

        def column_list(names: Sequence[str]) -> str:
            return ", ".join(map(_quote_identifier, names))

        def parquet_source(commits: Sequence[int]) -> str:
            return f"parquet.{_quote_identifier(_build_commit_glob(self.location, commits))}"

        commits = get_active_commits(self._last)
        columns = column_list(self.schema.names)
        if not commits:
            return (
                f"SELECT inline(CAST(array() AS ARRAY<{self.schema.simpleString()}>))"
            )
        base_sql = f"SELECT {columns} FROM {parquet_source(commits[:1])} AS old"
        if len(commits) == 1:
            return f"{base_sql} WHERE _stands"
        merge_source = parquet_source(commits if self.spec.version else commits[1:])
        precedence = f"struct({column_list(self._precedence())})"
        latest_sql = f"""
            SELECT newest.* FROM (
                SELECT max_by(IF(_stands, struct({columns}), NULL), {precedence}) AS newest
                FROM {merge_source} GROUP BY {column_list(self.spec.key)}
            ) WHERE newest IS NOT NULL"""
        if self.spec.version:
            return latest_sql
        join_condition = " AND ".join(
            f"old.{key} <=> new.{key}" for key in map(_quote_identifier, self.spec.key)
        )
        return f"{base_sql} ANTI JOIN {merge_source} AS new ON {join_condition} WHERE _stands UNION ALL {latest_sql}"

    def _publish(self, ddl_command: str) -> None:
        self.spark.sql(f"{ddl_command} VIEW {self.name} AS {self._view()}")

    def _create_copy(self, namespace: str) -> None:
        statement = f"CREATE TABLE IF NOT EXISTS {self.copy_name} ({self.spec.columns})"
        plugin = self.spark.conf.get(
            f"spark.sql.catalog.{namespace.partition('.')[0]}", ""
        )
        if "cassandra" in plugin.lower():
            # The Cassandra catalog requires a primary key and derives it from PARTITIONED BY.
            statement += (
                f" PARTITIONED BY ({', '.join(map(_quote_identifier, self.spec.key))})"
            )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        self.spark.sql(statement)
