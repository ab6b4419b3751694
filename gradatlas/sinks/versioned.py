"""Inserts, updates and deletes on plain Parquet, which has no ``MERGE``.

Each write adds data files and then publishes a small commit that lists the table's files. Readers
use the latest commit, so writes are atomic: an interrupted job leaves the old or the new version.
Files are clustered by key range, so a write to a large table reads only the row groups near its
keys and rewrites only the files that contain changed rows. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, spark_partition_id
from pyspark.sql.types import StructType

from gradatlas.functions.text import named
from gradatlas.operators.joins import skew_join
from gradatlas.runtime.files import (
    get_file_sizes,
    resolve_hadoop_path,
    list_names,
    write_text_atomically,
    read_text,
)
from gradatlas.runtime.scratch import materialize, scratch_scope
from gradatlas.runtime.sizing import is_broadcastable

COMPACT_EVERY = 16
SMALL_FILE_BYTES = 16 << 20

# Replaced files are retained for this many commits so that in-flight readers can finish.
RETAINED_VERSIONS = 8

# Maximum size of the IN filter on the first key column. Larger key sets use a range filter.
_LISTED_KEYS = 256


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase within each source."""

    source: str
    number: int = 0


class Commit(NamedTuple):
    version: int
    schema: dict
    files: list[str]
    applied: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, table: str, version: int) -> "Commit":
        return cls(
            **json.loads(read_text(spark, f"{table}/commits/{version:010d}.json"))
        )

    def publish(self, spark: SparkSession, table: str) -> None:
        write_text_atomically(
            spark,
            f"{table}/commits/{self.version:010d}.json",
            json.dumps(self._asdict()),
        )


class VersionedTable:
    """The table at ``path``, as of its latest commit. List the most selective key column first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        commit_files = list_names(spark, f"{path}/commits")
        if not commit_files:
            raise FileNotFoundError(f"no table at {path}")
        self.head = Commit.read(
            spark, path, int(commit_files[-1].removesuffix(".json"))
        )
        # Maps each file created by this writer to the last version that references it.
        self._written: dict[str, int] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType | str
    ) -> "VersionedTable":
        """Open the table, creating an empty one if it does not exist."""
        if not list_names(spark, f"{path}/commits"):
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            Commit(0, table_schema.jsonValue(), [], {}).publish(spark, path)
        return cls(spark, path)

    def read(self, commit: Commit | None = None) -> DataFrame:
        return self._read((commit or self.head).files)

    def read_matching(self, keys_df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return the stored rows that match ``keys_df``, using null-safe equality."""
        stored_df = self.read()
        if self.head.files and not is_broadcastable(stored_df):
            stored_df = stored_df.filter(_build_key_pushdown_filter(keys_df))
        candidates_df = stored_df.select("*", *extra_columns)
        return skew_join(
            candidates_df, keys_df, keys_df.columns, "left_semi", null_safe=True
        )

    def commits(self) -> Iterator[Commit]:
        """Iterate over the commits from the latest back to version 0."""
        return (
            Commit.read(self.spark, self.path, n)
            for n in range(self.head.version, -1, -1)
        )

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch is committed. Only a source's latest batch may be replayed."""
        if batch is None:
            return False
        last_applied = self.head.applied.get(batch.source, -1)
        if batch.number < last_applied:
            raise ValueError(
                f"{self.path} is ahead of {batch}: has its checkpoint been lost?"
            )
        return batch.number == last_applied

    def append(
        self, rows: DataFrame, batch: Batch | None = None, key: Sequence[str] = ()
    ) -> None:
        """Append rows, adding any new columns. Pass ``key`` to cluster them for later updates."""
        if not self.has_applied(batch):
            self._change(
                _cluster_by_key(rows, key, is_broadcastable(rows)) if key else rows,
                [],
                batch,
                key,
            )

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete the stored rows that match ``keys_df`` and insert ``rows`` for those keys."""
        self._rewrite(keys_df, lambda stored_df: rows, batch)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Insert or replace rows by ``key``. ``rows`` must contain one row per key."""
        self.replace(rows.select(*key), rows, batch)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert the result of ``merge_fn`` on the union of ``rows`` and matching stored rows."""
        self._rewrite(
            rows.select(*key), lambda df: merge_fn(df.unionByName(rows)), batch
        )

    def compact(self, key: Sequence[str] = ()) -> None:
        """Compact small files. This also runs automatically every ``COMPACT_EVERY`` commits."""
        data_dirs = {name.rpartition("/")[0] for name in self.head.files}
        sizes = {
            name: size
            for part in data_dirs
            for name, size in self._files_in(part).items()
        }
        small_files = [
            name for name in self.head.files if sizes[name] < SMALL_FILE_BYTES
        ]
        if len(small_files) > 1:
            df = self._read(small_files)
            self._commit(
                _cluster_by_key(df, key, is_broadcastable(df) or not key),
                small_files,
                None,
            )

    def rewritten_since(self, base_commit: Commit) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed and of the files added since ``base_commit``."""
        before = set(base_commit.files)
        after = set(self.head.files)
        return self._read(sorted(before - after)), self._read(sorted(after - before))

    def unused_files(self) -> list[str]:
        """List replaced and uncommitted files. A writer only deletes files that it created."""
        data_dirs = list_names(self.spark, f"{self.path}/data")
        all_files = {
            name for part in data_dirs for name in self._files_in(f"data/{part}")
        }
        return [
            f"{self.path}/{name}" for name in sorted(all_files - set(self.head.files))
        ]

    def _read(self, files: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self.head.schema))
        return reader.parquet(*(f"{self.path}/{name}" for name in files))

    def _files_in(self, part: str) -> dict[str, int]:
        sizes = get_file_sizes(self.spark, f"{self.path}/{part}")
        return {f"{part}/{name}": size for name, size in sizes.items()}

    def _rewrite(
        self,
        keys_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None,
    ) -> None:
        """Replace the stored rows that match ``keys_df`` by applying ``update_fn`` to them."""
        if self.has_applied(batch):
            return
        key = keys_df.columns
        with scratch_scope(self.spark):
            # Rewriting a small table is cheaper than searching it, and also compacts its files.
            if is_full_rewrite := not self.head.files or is_broadcastable(self.read()):
                old_files, df = self.head.files, update_fn(self.read_matching(keys_df))
            else:
                old_files, keys_df, df = self._differences(keys_df, update_fn)
            is_small = is_full_rewrite and is_broadcastable(df)
            if old_files:
                unchanged_df = skew_join(
                    self._read(old_files), keys_df, key, "left_anti", null_safe=True
                )
                df = unchanged_df.unionByName(df, allowMissingColumns=True)
            self._change(_cluster_by_key(df, key, is_small), old_files, batch, key)

    def _differences(
        self, keys_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple[list[str], DataFrame, DataFrame]:
        """Return the files to rewrite, the keys whose rows actually change, and their new rows."""
        key = keys_df.columns
        matched_df = materialize(
            self.read_matching(keys_df, col("_metadata.file_name").alias("_file"))
        )
        before_df = matched_df.drop("_file")
        if matched_df.isEmpty():
            return [], keys_df, update_fn(before_df)

        after_df = materialize(update_fn(before_df))
        changed_keys_df = materialize(
            get_changed_rows(before_df, after_df).select(*key).distinct()
        )

        def filter_changed(df: DataFrame) -> DataFrame:
            return skew_join(df, changed_keys_df, key, "left_semi", null_safe=True)

        names = {
            row[0]
            for row in filter_changed(matched_df).select("_file").distinct().collect()
        }
        files = [name for name in self.head.files if name.rpartition("/")[2] in names]
        return files, changed_keys_df, filter_changed(after_df)

    def _change(
        self,
        rows: DataFrame,
        old_files: Sequence[str],
        batch: Batch | None,
        key: Sequence[str],
    ) -> None:
        self._commit(rows, old_files, batch)
        if self.head.version % COMPACT_EVERY == 0:
            self.compact(key)

    def _commit(
        self, rows: DataFrame, old_files: Sequence[str], batch: Batch | None
    ) -> None:
        data_dir = f"data/{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{data_dir}")
        new_files = list(self._files_in(data_dir))
        current_schema = StructType.fromJson(self.head.schema)
        new_fields = [
            field for field in rows.schema if field.name not in current_schema.names
        ]
        commit = Commit(
            version=self.head.version + 1,
            schema=StructType([*current_schema, *new_fields]).jsonValue(),
            files=sorted(set(self.head.files) - set(old_files)) + new_files,
            applied=self.head.applied | ({batch.source: batch.number} if batch else {}),
        )
        commit.publish(self.spark, self.path)
        self.head = commit
        self._remove_expired(new_files)

    def _remove_expired(self, new_files: Sequence[str]) -> None:
        active_files = (self._written.keys() & self.head.files).union(new_files)
        self._written |= dict.fromkeys(active_files, self.head.version)
        for name, version in list(self._written.items()):
            if version < self.head.version - RETAINED_VERSIONS:
                file_system, expired_path = resolve_hadoop_path(
                    self.spark, f"{self.path}/{name}"
                )
                file_system.delete(expired_path, False)
                del self._written[name]


def get_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count differs between ``before`` and ``after``."""
    is_after = col("_is_after")
    combined_df = before.withColumn("_is_after", lit(False)).unionByName(
        after.withColumn("_is_after", lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*map(named, combined_df.drop("_is_after").columns))
        .agg(
            count_if(~is_after).alias("copies_before"),
            count_if(is_after).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def _cluster_by_key(rows: DataFrame, key: Sequence[str], few: bool) -> DataFrame:
    """Range-partition by key for evenly sized files. Small inputs (``few``) are only rebalanced."""
    # The input partition ID breaks ties, so that a hot key is spread over several files.
    return rows.hint("rebalance") if few else rows.orderBy(*key, spark_partition_id())


def _build_key_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate on the first key column that covers every row of ``keys_df``."""
    first_key = col(keys_df.columns[0])
    values = [
        row[0] for row in keys_df.select(first_key).distinct().take(_LISTED_KEYS + 1)
    ]
    if len(values) <= _LISTED_KEYS:
        predicate = first_key.isin([v for v in values if v is not None])
        has_nulls = None in values
    else:
        low, high, has_nulls = keys_df.agg(
            F.min(first_key), F.max(first_key), bool_or(first_key.isNull())
        ).first()
        predicate = first_key.between(low, high)
    return predicate | first_key.isNull() if has_nulls else predicate
