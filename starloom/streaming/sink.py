"""Exactly-once streaming writes to warehouse tables.

A micro-batch's tables are published atomically along with its batch id. If Spark replays the batch
after a restart, the id shows that it has already been committed.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import total
from starloom.operators.skew import skew_join
from starloom.sources.filesystem import Folder
from starloom.sources.warehouse import TableVersion, Warehouse

WriteBatch = Callable[[DataFrame], Mapping[str, TableVersion]]

# Keep state in RocksDB rather than on the heap, and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An append-only table is compacted once it consists of more than this many writes.
MAX_WRITES = 16

_settings_lock = threading.Lock()


@contextmanager
def _apply_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily set the configs a query copies at startup. The session's own state store settings take precedence."""
    with _settings_lock:
        original_conf = spark.conf.getAll
        overrides = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if key not in original_conf
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)


@dataclass(frozen=True)
class Sink:
    """The target warehouse and write settings for streaming queries.

    By default a query processes the available data and stops. With a ``trigger`` such as
    ``{"processingTime": "1 minute"}`` it keeps running. ``state_partitions`` is fixed when a query first
    starts, and defaults to the session's number of shuffle partitions. Tables that a batch looks up by key
    are hash-partitioned into ``buckets`` buckets; this number must not change for an existing table.
    """

    warehouse: Warehouse
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_partitions: int | None = None
    buckets: int = 16

    def start(
        self,
        table: str,
        stream_df: DataFrame,
        write_batch: WriteBatch,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query that maintains ``table`` and any other tables that ``write_batch`` writes."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            current_version = self.warehouse.snapshot().get(table)
            last_batch_id = current_version.last_batch if current_version else None
            if last_batch_id is not None and last_batch_id > batch_id:
                raise RuntimeError(
                    f"{table} is at batch {last_batch_id}, ahead of its checkpoint"
                )
            if last_batch_id == batch_id:
                # Already committed, but the batch must still run so that the query's state advances.
                batch_df.write.format("noop").mode("append").save()
                return
            versions = write_batch(batch_df)
            self.warehouse.publish(
                {
                    name: replace(version, last_batch=batch_id)
                    for name, version in versions.items()
                }
            )

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**self.trigger)
        )
        with _apply_state_settings(stream_df.sparkSession, self.state_partitions):
            return writer.option(
                "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{table}"
            ).start()

    def appended(self, table: str, new_version: TableVersion) -> TableVersion:
        """Return a version of the table with the newly written rows appended.

        Above ``MAX_WRITES``, the newest writes are compacted, skipping the oldest ones that are each larger than
        all later writes combined. A row is thus rewritten only when the data around it has roughly doubled.
        """
        version = new_version.plus(self.warehouse.snapshot().get(table))
        writes = version.writes()
        if len(writes) <= MAX_WRITES:
            return version
        root = Folder(self.warehouse.spark, self.warehouse.root)
        sizes = [sum(map(root.size, write.folders)) for write in writes]
        compact_from = next(
            (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        compacted = self.warehouse.rewritten(
            table, reduce(TableVersion.plus, writes[compact_from:])
        )
        return reduce(TableVersion.plus, reversed(writes[:compact_from]), compacted)

    def write_bucketed(self, table: str, df: DataFrame, key: str) -> TableVersion:
        """Write ``df`` partitioned by a ``bucket`` column derived from the hash of ``key``."""
        current_version = self.warehouse.snapshot().get(table)
        layout = {"buckets": str(self.buckets)}
        if current_version and current_version.sources != layout:
            raise ValueError(f"{table} was not written in {self.buckets} buckets")
        bucketed_df = df.withColumn("bucket", pmod(xxhash64(key), lit(self.buckets)))
        new_version = self.warehouse.write(
            table, bucketed_df.hint("rebalance", col("bucket")), "bucket"
        )
        return replace(new_version, sources=layout)

    def upserted(self, table: str, updates_df: DataFrame, key: str) -> TableVersion:
        """Return a version of the table with ``updates_df`` upserted by ``key``. Only affected buckets are rewritten."""
        new_version = self.write_bucketed(table, updates_df, key)
        current_version = self.warehouse.snapshot().get(table)
        if current_version is None:
            return new_version
        affected, unaffected = current_version.split(new_version.partitions())
        unchanged_df = skew_join(
            self.warehouse.read(affected), self.warehouse.read(new_version), key, "anti"
        )
        return new_version.plus(self.write_bucketed(table, unchanged_df, key)).plus(
            unaffected
        )

    def accumulated(self, table: str, df: DataFrame, keys: list[str]) -> TableVersion:
        """Return a version of the table with the non-key columns of ``df`` added to the running totals per key."""
        if table in self.warehouse.snapshot():
            df = self.warehouse.table(table).unionByName(df)
        sums = [total(name).alias(name) for name in df.columns if name not in keys]
        return self.warehouse.write(table, df.groupBy(*keys).agg(*sums))
