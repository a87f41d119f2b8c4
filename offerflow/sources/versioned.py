"""A versioned Parquet table that can be replaced while it is being read.

Spark cannot overwrite the files it is reading, and a job may fail mid-write. Data is therefore
always written to a new directory, then committed by writing a small numbered manifest::

    <root>/parts/<random>/*.parquet
    <root>/versions/0000000007.json

Directories that no manifest references are ignored. Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerflow.sources import filesystem
from offerflow.sources.tables import create_small_dataframe

_PARTS_PREFIX = "parts/"


@dataclass(frozen=True)
class Version:
    """A committed version with its data directories and commit metadata. Version 0 is the empty table."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under ``root``, which need not exist yet."""

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def latest(self) -> Version:
        """Return the latest committed version."""
        manifest_path = filesystem.find_last_match(
            self.spark, f"{self.root}/versions/*.json"
        )
        return self._load(manifest_path) if manifest_path else Version()

    def version(self, version_number: int) -> Version:
        """Return the committed version with the given number."""
        return self._load(self._marker(version_number)) if version_number else Version()

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.read_parts(self.latest().parts)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given data directories. A corrupt or missing file fails the job that reads it."""
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.parquet(*map(self.locate, parts))

    def new_part(self) -> str:
        """Generate a name for a new data directory, which is invisible to readers until committed."""
        return f"{_PARTS_PREFIX}{uuid4().hex}"

    def locate(self, part: str) -> str:
        """Resolve a data directory to an absolute path. Managed parts use relative paths so the table can be moved."""
        return (
            filesystem.qualify_path(self.spark, f"{self.root}/{part}")
            if part.startswith(_PARTS_PREFIX)
            else part
        )

    def write_part(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted data directory and return its name."""
        part = self.new_part()
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            self.locate(part)
        )
        return part

    def commit(self, parent: Version, parts: Sequence[str], **metadata: Any) -> Version:
        """Commit ``parts`` as the next version. Raises ``FileExistsError`` if ``parent`` is no longer the latest."""
        version = Version(parent.number + 1, list(parts), metadata)
        filesystem.create_text_atomically(
            self.spark, self._marker(version.number), json.dumps(asdict(version))
        )
        return version

    def replace(self, df: DataFrame, **metadata: Any) -> Version:
        """Replace the table's contents by writing and committing ``df`` as a new version."""
        return self.commit(self.latest(), [self.write_part(df)], **metadata)

    def superseded_folders(self, keep: int) -> list[str]:
        """List managed data directories referenced only by versions older than the latest ``keep``, for cleanup."""
        parts_newest_first = [
            self.version(number).parts for number in range(self.latest().number, 0, -1)
        ]
        stale_parts = set().union(*parts_newest_first) - set().union(
            *parts_newest_first[: max(keep, 1)]
        )
        folders = [
            self.locate(part)
            for part in sorted(stale_parts)
            if part.startswith(_PARTS_PREFIX)
        ]
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def _marker(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:010d}.json"

    def _load(self, manifest_path: str) -> Version:
        return Version(**json.loads(filesystem.read_text(self.spark, manifest_path)))
