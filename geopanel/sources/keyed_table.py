"""Crash-safe upserts on plain Parquet."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geopanel import storage
from geopanel.operators.ranking import latest_per_key
from geopanel.sources.schemas import DATE, INT, LONG, TEXT, record

# Each month's rows are clustered into this many buckets by a hash of the remaining key columns.
BUCKETS_PER_MONTH = 1_024
# Metadata stored with each row. The last three are partition columns taken from the folder names.
_METADATA_SCHEMA = record(
    version=LONG, slot=LONG, versions=TEXT, attempt=TEXT, month=INT
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key and one folder per version, numbered from 0.

    Each version stores only its changed rows, and reads return the latest row per key. Rows that
    fail the SQL predicate ``exists_when`` are tombstones. Files are never overwritten or deleted:
    a version is committed once its folder is complete, and rewriting it is a no-op. Every
    ``fan_in`` folders of equal span are also compacted into one, so read and write amplification
    grow only logarithmically with the number of versions. Concurrent writers are not supported.

    Folders are partitioned by the month of the first date key and sorted by a hash of the other
    keys. Key lookups therefore prune other months, and skip most row groups if the keys are few.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    exists_when: str = "true"
    fan_in: int = 16

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``matching`` holds some or all of the key columns and filters the read to their values.
        """
        last = (self.next_version() if before is None else before) - 1
        latest_df = self._newest_rows(self._covering(0, last), matching)
        return latest_df.filter(self.exists_when).drop("version")

    def next_version(self) -> int:
        """Return the first uncommitted version number, found by exponential search."""
        bound = 1
        while self.has(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound), True, lo=bound // 2, key=lambda v: not self.has(v)
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return self._folder(version, version) is not None

    def upsert(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, replacing rows by key. Keys in ``df`` must be unique."""
        if self.has(version):
            return
        if version and not self.has(version - 1):
            raise ValueError(f"{self.path} lacks the version before {version}")
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        self._write(version, version, df.selectExpr(*casts, f"{version}L AS version"))
        if (span := self._spans_ending_at(version)[0]) > 1:
            first = version + 1 - span
            self._write(
                first, version, self._newest_rows(self._covering(first, version))
            )

    def merge(
        self, version: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Reduce ``df`` and matching stored rows to one per key with ``combine``, then upsert."""
        if self.has(version):
            return
        incoming_df = combine(df.select(self.schema.names))
        if version == 0:
            self.upsert(version, incoming_df)
            return
        with storage.scratch_table(incoming_df) as staged_df:
            existing_df = self.read(
                matching=staged_df.select(*self.keys), before=version
            )
            self.upsert(version, combine(existing_df.unionByName(staged_df)))

    def accumulate(self, version: int, df: DataFrame) -> None:
        """Add the non-key values in ``df`` to the stored totals for each key."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        self.merge(version, df, lambda amounts: amounts.groupBy(*self.keys).agg(*sums))

    def written(self, version: int) -> DataFrame:
        """Return the rows written by ``version``."""
        return self._newest_rows(self._covering(version, version)).drop("version")

    def signed_changes(self, version: int) -> DataFrame:
        """Return a version's changelog: new rows with ``sign`` 1 and replaced rows with -1."""
        written_df = self.written(version)
        replaced_df = self.read(matching=written_df.select(*self.keys), before=version)
        return (
            written_df.filter(self.exists_when)
            .withColumn("sign", F.lit(1))
            .unionByName(replaced_df.withColumn("sign", F.lit(-1)))
        )

    @property
    def _day_key(self) -> str | None:
        return next(
            (key for key in self.keys if self.schema[key].dataType == DATE), None
        )

    @property
    def _month(self) -> Column:
        """The month partition value as yyyyMM (e.g. 202003), or 0 if there is no date."""
        date_expr = self._day_key or "date(NULL)"
        return F.expr(f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)")

    @property
    def _slot(self) -> Column:
        hash_keys = [key for key in self.keys if key != self._day_key]
        hash_cols = (F.col(key).cast(self.schema[key].dataType) for key in hash_keys)
        bucket = F.pmod(F.xxhash64(self._month, *hash_cols), F.lit(BUCKETS_PER_MONTH))
        return self._month.cast("bigint") * BUCKETS_PER_MONTH + bucket

    def _write(self, first: int, last: int, df: DataFrame) -> None:
        path = storage.make_attempt_path(self._attempts(first, last))
        bucketed_df = df.withColumns({"slot": self._slot, "month": self._month})
        clustered_df = bucketed_df.hint("rebalance", "slot").sortWithinPartitions(
            "month", "slot"
        )
        clustered_df.write.partitionBy("month").parquet(path)
        storage.write_marker(self.spark, path)

    def _newest_rows(
        self, folders: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, *_METADATA_SCHEMA]))
        if not folders:
            # limit(0) lets the optimizer eliminate joins against the empty table.
            df = reader.parquet().limit(0)
        else:
            df = reader.option("basePath", self.path).parquet(*folders)
            df = df if matching is None else self._narrow(df, matching)
        df = df.select(*self.schema.names, "version")
        return latest_per_key(df, self.keys, ["version"]) if len(folders) > 1 else df

    def _narrow(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        if set(self.keys) <= set(matching.columns):
            # Safe to collect: one row per month, each with at most BUCKETS_PER_MONTH values.
            buckets = dict(
                matching.groupBy(self._month).agg(F.collect_set(self._slot)).collect()
            )
            df = df.filter(F.col("month").isin(list(buckets))).filter(
                _build_bucket_predicate(buckets)
            )
        keys_df = matching.toDF(*(f"wanted_{name}" for name in matching.columns))
        join_condition = " AND ".join(
            f"{name} <=> wanted_{name}" for name in matching.columns
        )
        return df.join(keys_df, F.expr(join_condition), "left_semi")

    def _covering(self, first: int, last: int) -> list[str]:
        """Return the fewest committed folders that cover versions ``first`` through ``last``."""
        folders = []
        while last >= first:
            for span in self._spans_ending_at(last):
                if last - span + 1 >= first and (
                    folder := self._folder(last - span + 1, last)
                ):
                    break
            else:
                raise FileNotFoundError(f"{self.path} lacks version {last}")
            folders.append(folder)
            last -= span
        return folders

    def _spans_ending_at(self, version: int) -> list[int]:
        """Return the possible version counts of a folder ending at ``version``, largest first."""
        spans = [1]
        while (version + 1) % (spans[0] * self.fan_in) == 0:
            spans.insert(0, spans[0] * self.fan_in)
        return spans

    def _folder(self, first: int, last: int) -> str | None:
        return storage.find_completed_attempt(self.spark, self._attempts(first, last))

    def _attempts(self, first: int, last: int) -> str:
        return storage.child_path(self.path, f"versions={first:09d}-{last:09d}")


def _build_bucket_predicate(buckets_by_month: dict[int, list[int]]) -> str:
    """Build a SQL predicate for Parquet pushdown, using a range for months with many buckets."""
    predicates = [
        (
            f"slot IN ({', '.join(f'{bucket}L' for bucket in buckets)})"
            if len(buckets) <= BUCKETS_PER_MONTH // 4
            else f"slot BETWEEN {min(buckets)}L AND {max(buckets)}L"
        )
        for buckets in buckets_by_month.values()
    ]
    return " OR ".join(predicates or ["false"])
