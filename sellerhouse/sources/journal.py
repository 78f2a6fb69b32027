"""Durable commit log for tracking job progress."""

import json
from typing import Any

from pyspark.sql import SparkSession

from sellerhouse.session import unique_name
from sellerhouse.sources.files import resolve


class Journal:
    """A directory of sequentially numbered JSON entries, where the latest is the current state.

    Entries are committed atomically. Jobs write their data before the entry, so the journal never
    references partial output from a failed run. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._folder = resolve(spark, path)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        count = self._entry_count()
        if not count:
            return None
        stream = self._files.open(self._entry(count))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest_or(self, initial_entry: dict[str, Any]) -> dict[str, Any]:
        """Return the latest entry, first appending ``initial_entry`` if the journal is empty."""
        latest = self.latest()
        if latest is None:
            self.append(initial_entry)
        return latest or initial_entry

    def append(self, entry: dict[str, Any]) -> None:
        """Commit a new entry by writing a temporary file and renaming it."""
        temp_path = self._folder.suffix(unique_name("/draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        target = self._entry(self._entry_count() + 1)
        if not self._files.rename(temp_path, target):
            raise OSError(
                f"could not record {target.toString()}; is another job writing there?"
            )

    def _entry(self, sequence_number: int) -> Any:
        return self._folder.suffix(f"/{sequence_number:010d}.json")

    def _entry_count(self) -> int:
        """Count entries by exponential search, as a streaming journal is too large to list."""
        low, high = 0, 1
        while self._files.exists(self._entry(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._entry(mid)):
                low = mid
            else:
                high = mid
        return low
