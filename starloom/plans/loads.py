"""Audited multi-table loads that are published atomically and can be resumed after an interruption."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from starloom.clock import Clock
from starloom.sources.filesystem import Folder
from starloom.sources.journal import Journal
from starloom.sources.tables import from_records
from starloom.sources.warehouse import TableVersion, Warehouse

log = logging.getLogger(__name__)

SourceLoadIds = Mapping[str, str | None]

PROGRESS_DIR = "_progress"
AUDIT_SCHEMA = (
    "load_id string, job string, attempt int, run_time timestamp_ntz, layer string, table_name string, "
    "rows_read bigint, rows_written bigint, rows_rejected bigint, status string, error string, seconds double, "
    "settings string"
)


def _audit_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/audit/loads"


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Read the audit log. Each load attempt has one row per table, plus a summary row with a null table name."""
    return warehouse.spark.read.schema(AUDIT_SCHEMA).parquet(_audit_path(warehouse))


@dataclass(frozen=True)
class TableWriteResult:
    """The table version written by a load, with its row counts and any rejected rows."""

    version: TableVersion
    rows_written: int | None = None
    rows_read: int | None = None
    rejects: TableVersion | None = None
    rows_rejected: int | None = None

    @classmethod
    def from_entry(cls, entry: dict) -> TableWriteResult:
        """Deserialize a result from the output of ``dataclasses.asdict``."""
        versions = {
            name: TableVersion(**entry[name])
            for name in ("version", "rejects")
            if entry[name]
        }
        return cls(**entry | versions)


class InputChangedError(Exception):
    """Raised when a load is resumed with different inputs or rules. The load must be restarted from scratch."""


class Load:
    """A context manager that writes tables and publishes them together when it exits without an error.

    On an error, nothing is published and the exception is audited and propagated. Each completed table
    is checkpointed, so ``Load.resume`` can continue from there. Partial writes are never checkpointed,
    and therefore never read. Publishing also updates the catalog views.
    """

    def __init__(self, warehouse: Warehouse, job: str, clock: Clock):
        self.warehouse = warehouse
        self.job = job
        self.clock = clock
        self._load_id = uuid.uuid4().hex
        self._attempt = 1
        self._stored: dict[str, TableWriteResult] = {}
        self._entries: list[dict] = []
        self._settings: dict[str, str] = {}
        self._suspended_for: str | None = None
        self._started = time.perf_counter()
        self._progress = _progress(warehouse, job)
        self._lock = threading.Lock()

    @classmethod
    def resume(cls, warehouse: Warehouse, job: str) -> Load:
        """Create the next attempt of the job's unfinished load from its checkpoint, reusing the original clock."""
        checkpoint = _progress(warehouse, job).latest()
        if not checkpoint:
            raise LookupError(
                f"The warehouse at {warehouse.root} has no unfinished {job}"
            )
        load = cls(
            warehouse, job, Clock.parse(checkpoint["run_time"], checkpoint["as_of"])
        )
        load._load_id = checkpoint["load_id"]
        load._attempt = checkpoint["attempt"] + 1
        load._stored = {
            name: TableWriteResult.from_entry(entry)
            for name, entry in checkpoint["stored"].items()
        }
        load._entries = [
            entry for entry in checkpoint["entries"] if entry["status"] == "ok"
        ]
        load._settings = dict(checkpoint.get("settings", {}))
        return load

    def pin(self, **settings: str) -> Load:
        """Record settings that affect the load's output. They are audited and must not change between attempts."""
        for name, value in settings.items():
            if self._settings.setdefault(name, value) != value:
                raise InputChangedError(
                    f"The unfinished {self.job} began with {name} {self._settings[name]}, not {value}"
                )
        return self

    def __enter__(self) -> Load:
        self._save_progress()
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self._audit("failed", _format_error(error))
        elif self._suspended_for is not None:
            self._audit("stopped", self._suspended_for)
        else:
            self._publish()

    def suspend(self, reason: str) -> None:
        """Mark this attempt to exit without publishing, so that a later attempt can finish the load."""
        self._suspended_for = reason

    def run(
        self,
        name: str,
        write_fn: Callable[[], TableWriteResult],
        sources: SourceLoadIds | None = None,
    ) -> TableWriteResult:
        """Call ``write_fn`` and checkpoint the result, unless the table was already written from the same sources."""
        if name in self._stored:
            if sources is not None and sources != self._stored[name].version.sources:
                raise InputChangedError(
                    f"The unfinished {self.job} stored {name} from input that has changed since"
                )
            return self._stored[name]
        start_time = time.perf_counter()
        try:
            result = write_fn()
        except Exception as error:
            self._note(name, start_time, status="failed", error=_format_error(error))
            raise
        if sources is not None:
            result = replace(
                result, version=replace(result.version, sources=dict(sources))
            )
        row_counts = {
            "rows_read": result.rows_read,
            "rows_written": result.rows_written,
        }
        with self._lock:
            self._note(
                name,
                start_time,
                status="ok",
                rows_rejected=result.rows_rejected,
                **row_counts,
            )
            self._stored[name] = result
            self._save_progress()
        return result

    def store(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        sources: SourceLoadIds | None = None,
        read: DataFrame | None = None,
    ) -> DataFrame:
        """Write the output of ``build_fn`` as a table and read it back. ``read`` is only used to count input rows."""

        def write_table() -> TableWriteResult:
            version = self.warehouse.write(name, build_fn())
            return TableWriteResult(
                version,
                self.warehouse.count(version),
                None if read is None else read.count(),
            )

        return self.warehouse.read(self.run(name, write_table, sources).version)

    def include(
        self, name: str, version: TableVersion, sources: SourceLoadIds | None = None
    ) -> None:
        """Register an already written version to be published with the load's other tables. Its rows are not counted."""
        self.run(name, lambda: TableWriteResult(version), sources)

    def outcome(self, name: str) -> TableWriteResult | None:
        """Return this load's write result for a table, if any."""
        return self._stored.get(name)

    def report(self) -> DataFrame:
        """Return the audit rows for this load's tables, including those written by earlier attempts."""
        return self._audit_rows(self._entries)

    def _publish(self) -> None:
        try:
            self.warehouse.publish_with_views(
                {name: result.version for name, result in self._stored.items()}
            )
        except Exception as error:
            self._audit("failed", _format_error(error))
            raise
        self._progress.append({})
        self._audit("ok", None)

    def _note(self, name: str, start_time: float, **audit_fields: object) -> None:
        layer, table = name.split(".")
        seconds = time.perf_counter() - start_time
        self._entries.append(
            dict(
                audit_fields,
                attempt=self._attempt,
                layer=layer,
                table_name=table,
                seconds=seconds,
            )
        )
        log.info("%s: %s took %.1f s: %s", self.job, name, seconds, audit_fields)

    def _save_progress(self) -> None:
        self._progress.append(
            {
                "load_id": self._load_id,
                "attempt": self._attempt,
                "run_time": self.clock.run_time.isoformat(),
                "as_of": self.clock.as_of.isoformat(),
                "stored": {
                    name: asdict(result) for name, result in self._stored.items()
                },
                "entries": self._entries,
                "settings": self._settings,
            }
        )

    def _audit_rows(self, entries: list[dict]) -> DataFrame:
        settings = (
            ", ".join(f"{name}={value}" for name, value in self._settings.items())
            or None
        )
        common_fields = {
            "load_id": self._load_id,
            "job": self.job,
            "run_time": self.clock.run_time,
            "settings": settings,
        }
        return from_records(
            self.warehouse.spark,
            [common_fields | entry for entry in entries],
            AUDIT_SCHEMA,
        )

    def _audit(self, status: str, error: str | None) -> None:
        table_entries = [
            entry for entry in self._entries if entry["attempt"] == self._attempt
        ]
        seconds = time.perf_counter() - self._started
        summary_entry = {
            "attempt": self._attempt,
            "status": status,
            "error": error,
            "seconds": seconds,
        }
        summary_entry["rows_written"] = sum(
            entry.get("rows_written") or 0 for entry in table_entries
        )
        self._audit_rows([*table_entries, summary_entry]).coalesce(1).write.parquet(
            _audit_path(self.warehouse), mode="append"
        )
        log.info(
            "%s: attempt %d ended as '%s' after %.1f s",
            self.job,
            self._attempt,
            status,
            seconds,
        )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List orphaned directories from superseded and failed loads, excluding any checkpointed by an unfinished load."""
    jobs = Folder(warehouse.spark, f"{warehouse.root}/{PROGRESS_DIR}").names("*")
    checkpoint_entries = [
        entry
        for job in jobs
        for entry in _progress(warehouse, job).latest().get("stored", {}).values()
    ]
    pending_results = [
        TableWriteResult.from_entry(entry) for entry in checkpoint_entries
    ]
    return warehouse.unused_folders(
        version
        for result in pending_results
        for version in (result.version, result.rejects)
        if version
    )


def _progress(warehouse: Warehouse, job: str) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.root}/{PROGRESS_DIR}/{job}")


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
