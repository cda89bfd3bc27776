"""A small, versioned JSON document. Each revision is written to a new file, so updates are atomic."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from starloom.sources.filesystem import Folder


class Journal:
    """An append-only log of numbered document revisions. Supports many readers but one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        latest_file = self._folder.last_name("[0-9]*.json")
        self._revision = int(latest_file.removesuffix(".json")) if latest_file else 0
        self._document = (
            json.loads(self._folder.read_text(latest_file)) if latest_file else {}
        )

    def _next_name(self) -> str:
        return f"{self._revision + 1:012d}.json"

    def latest(self) -> dict:
        """Return the latest revision, or an empty document if there is none."""
        while self._folder.has(self._next_name()):
            self._document = json.loads(self._folder.read_text(self._next_name()))
            self._revision += 1
        return self._document

    def append(self, document: dict) -> None:
        """Append a revision. Fails if another writer has committed one since this instance's last read."""
        text = json.dumps(document, indent=1)
        self._folder.create_text(self._next_name(), text)
        self._document = json.loads(text)
        self._revision += 1
