"""An append-only log of small, numbered JSON records, such as table versions or ledger entries."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from listing_lake.sources.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has written to the journal since this job opened it."""


class Journal:
    """A directory of immutable, atomically committed records.

    An instance tracks the records that existed when it was opened and those it has added itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._length = self._folder.count("*.json")

    def __len__(self) -> int:
        return self._length

    def record(self, sequence_number: int) -> dict[str, Any]:
        """Return the record with the given 1-based sequence number."""
        return json.loads(self._folder.read(_file_name(sequence_number)))

    def read(self, schema: str) -> DataFrame:
        """Read all records into a DataFrame, one per row."""
        return self._spark.read.schema(schema).json(
            [self._folder.url] if self._length else []
        )

    def add(self, record: dict[str, Any]) -> None:
        """Write the next record to a hidden temporary file, then commit it by renaming the file."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        self._folder.create(temp_name, json.dumps(record).encode())
        try:
            self._folder.rename(temp_name, _file_name(self._length + 1))
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was written by another job") from exc
        self._length += 1


def _file_name(sequence_number: int) -> str:
    return f"{sequence_number:010d}.json"
