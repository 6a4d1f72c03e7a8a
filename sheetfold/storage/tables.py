"""Parquet tables that support upserts and appends for incremental and streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import batched, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64

from sheetfold.operators.joins import anti_join, semi_join
from sheetfold.operators.merge import Precedence, top_ranked_values
from sheetfold.schema import exclude_fields
from sheetfold.storage.versions import SNAPSHOT, Version, VersionStore

DELETED = "deleted"

# Each lookup key hashes to a slot. Each bucket partition of a version holds a sorted slot range.
_NUM_SLOTS = 1 << 24
_NUM_BUCKETS = 8
# Maximum number of slots to push down to the Parquet reader for page skipping. The reader matches
# individual values only for short IN lists and falls back to a min/max range for longer ones.
_NAMED_SLOTS = 500
_SLOTS_PER_LIST = 10


class _UpsertTable(ABC):
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent upserts.

    An upsert writes only its own rows and reads no existing data, so its cost is independent of
    table size. After ``compact_after`` upserts, the table is compacted into a new snapshot,
    which bounds the number of folders that a read has to open.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        partition_by: Sequence[str] = (),
        compact_after: int = 50,
    ):
        self.keys = list(keys)
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._partition_by = partition_by
        self._compact_after = compact_after

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all current rows."""

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._versions.newest_first())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows, which must have unique keys, and return them as written."""
        num_versions = len(self._versions.in_force())
        new_version = self._write(df, "upsert" if num_versions else SNAPSHOT)
        if num_versions >= self._compact_after:
            self._write(self.read(), SNAPSHOT)
        return self._scan([new_version])

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._versions.read(versions, self._schema)

    def _write(self, df: DataFrame, label: str) -> Version:
        with self._versions.writing(label) as folder:
            df.write.partitionBy(*self._partition_by).parquet(folder)
        return Version(folder, label)


class FillNullsTable(_UpsertTable):
    """A table whose upserts insert new keys and fill nulls, but never overwrite non-null values."""

    def read(self) -> DataFrame:
        """Return all current rows, merging only the keys upserted since the snapshot."""
        versions = self._versions.in_force()
        snapshot = self._scan(versions[-1:])
        if len(versions) < 2:
            return snapshot.drop("version")
        upserts = self._scan(versions[:-1])
        affected = semi_join(snapshot, upserts, self.keys).unionByName(upserts)
        fields = exclude_fields(snapshot.columns, "version", *self.keys)
        merged = affected.groupBy(*self.keys).agg(
            *top_ranked_values(fields, Precedence(("version",)))
        )
        return merged.unionByName(
            anti_join(snapshot, upserts, self.keys).drop("version")
        )


class KeyedTable(_UpsertTable):
    """A table whose upserts replace entire rows. A row with ``DELETED`` set to true is a tombstone.

    If ``lookup_by`` gives a subset of the key columns, rows are bucketed and sorted by their hash,
    so that ``lookup`` reads only the partitions and pages that may contain the requested keys.
    """

    def __init__(self, *args, lookup_by: Sequence[str] = (), **kwargs):
        super().__init__(*args, **kwargs)
        self._lookup_by = lookup_by
        self._schema += f", {DELETED} boolean"
        if lookup_by:
            self._schema += ", hash_slot int, hash_bucket int"
            self._partition_by = [*self._partition_by, "hash_bucket"]

    def read(self) -> DataFrame:
        """Return all current rows. The snapshot is not shuffled as long as upserts are small."""
        versions = self._versions.in_force()
        snapshot = self._scan(versions[-1:])
        if len(versions) < 2:
            return self._live(snapshot)
        upserts = self._scan(versions[:-1])
        unchanged = anti_join(snapshot, upserts, self.keys)
        return self._live(unchanged.unionByName(self._newest(upserts)))

    def lookup(self, keys_df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df``, which must contain only key columns.

        ``among`` is an optional predicate on key columns that further prunes the scan.
        """
        versions = self._versions.in_force()
        df = self._scan(versions)
        if among is not None:
            df = df.filter(among)
        if versions and self._lookup_by:
            df = self._in_slots_of(df, keys_df)
        df = semi_join(df, keys_df, keys_df.columns)
        return self._live(df if len(versions) < 2 else self._newest(df))

    def _slot(self) -> Column:
        return pmod(xxhash64(*self._lookup_by), _NUM_SLOTS).cast("int")

    def _in_slots_of(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        slots = [
            slot
            for (slot,) in keys_df.select(self._slot())
            .distinct()
            .take(_NAMED_SLOTS + 1)
        ]
        if not 0 < len(slots) <= _NAMED_SLOTS:
            return df if slots else df.limit(0)
        buckets = {slot * _NUM_BUCKETS // _NUM_SLOTS for slot in slots}
        in_lists = (
            ", ".join(map(str, chunk)) for chunk in batched(slots, _SLOTS_PER_LIST)
        )
        slot_predicate = " OR ".join(
            f"hash_slot IN ({in_list})" for in_list in in_lists
        )
        return df.filter(col("hash_bucket").isin(buckets)).filter(slot_predicate)

    def _write(self, df: DataFrame, label: str) -> Version:
        if self._lookup_by:
            bucket = (self._slot() / (_NUM_SLOTS // _NUM_BUCKETS)).cast("int")
            hashed = df.withColumns({"hash_slot": self._slot(), "hash_bucket": bucket})
            repartitioned = hashed.hint("rebalance", *self._partition_by)
            if label == SNAPSHOT:
                # Slots are uniformly distributed, so range partitioning needs no sampling.
                num_partitions = int(
                    df.sparkSession.conf.get("spark.sql.shuffle.partitions")
                )
                partition_id = (col("hash_slot") / _NUM_SLOTS * num_partitions).cast(
                    "int"
                )
                repartitioned = hashed.repartitionById(num_partitions, partition_id)
            df = repartitioned.sortWithinPartitions(*self._partition_by, "hash_slot")
        return super()._write(df, label)

    def _newest(self, df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return df.withColumn("_age", rank).filter("_age = 1").drop("_age")

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        active_rows = df.filter(f"{DELETED} IS NOT TRUE")
        return active_rows.drop("version", "hash_slot", "hash_bucket", DELETED)


class BatchLog:
    """An append-only table with exactly-once writes for the micro-batches of a single stream.

    Tiered compaction merges every ``merge_after`` folders of one level into one at the next level,
    so both folders opened per read and rewrites per row are logarithmic in the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge_after: int = 16
    ):
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._merge_after = merge_after

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._scan(self._versions.in_force())

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows. Retrying the latest batch is idempotent."""
        label = f"batch-{batch_id}"
        latest = next(self._versions.newest_first(), None)
        if latest is None or latest.label != label:
            self._merge_full_levels()
            with self._versions.writing(label) as folder:
                df.write.parquet(folder)
            latest = Version(folder, label)
        return self._scan([latest])

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._versions.read(versions, self._schema).drop("version")

    def _merge_full_levels(self) -> None:
        def get_level(version: Version) -> int:
            prefix, number = version.label.split("-")[:2]
            return int(number) if prefix == "level" else 0

        while True:
            recent = list(islice(self._versions.newest_first(), self._merge_after))
            if len(recent) < self._merge_after or get_level(recent[0]) != get_level(
                recent[-1]
            ):
                return
            label = f"level-{get_level(recent[0]) + 1}-from-{recent[-1].first}"
            with self._versions.writing(label) as folder:
                self._scan(recent).write.parquet(folder)
