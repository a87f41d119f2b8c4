"""Read directories of small text files, one subdirectory per collector, as DataFrames with a row per file or line.

Spark's file sources index the whole tree in a single process, and skip empty files and names starting with '_' or
'.'. This module instead distributes the listing across tasks, then reads only the selected files in separate tasks.
"""

import os
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerflow.functions.dates import SCRAPED_FILE_PATTERN
from offerflow.operators.long_texts import TextBatches, map_texts
from offerflow.schema import BINARY, LONG, STRING, TIMESTAMP, struct_of
from offerflow.sources import filesystem
from offerflow.sources.staging import WORK_FOLDER
from offerflow.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from offerflow.sources.workspace import cached

_ENTRIES = struct_of(file_path=STRING, micros=LONG, size=LONG, stored_path=STRING)
_LISTING = struct_of(
    file_path=STRING, landed_at=TIMESTAMP, size=LONG, stored_path=STRING
)

# Capped because every listing task scans the root directory to find its assigned entries.
_MAX_LISTING_TASKS = 256
_BYTES_AT_ONCE = 1 << 20
_NAMES_AT_ONCE = 1_000
_NAMES_PER_TASK = 1_000_000

# Few stores allow setting mtime, so a restored file is named with its escaped path, this separator and its arrival time.
_ARRIVAL_MARK = "%@"
# Long names are split to fit file system length limits. This marker continues a name in a subdirectory.
_CONTINUATION, _NAME_CHARS = "%/", 56


def _open_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    system, base = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return system, base.rstrip("/")


def _encode_path(path: str, micros: int) -> str:
    """Percent-encode only characters that cannot be stored, allow path traversal or clash with the work directory."""
    unsafe_pattern = rf"[%\0]|\.(?=/|\Z)|\A/|/(?=/|\Z)|\.(?={WORK_FOLDER[1:]})"
    escaped = re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", path)
    return (
        re.sub(f"[^/]{{{_NAME_CHARS}}}(?=[^/])", rf"\g<0>{_CONTINUATION}", escaped)
        + f"{_ARRIVAL_MARK}{micros}"
    )


def _build_listing_entry(
    stored_path: str, file_info: fs.FileInfo
) -> tuple[str, int, int, str]:
    escaped, separator, micros = stored_path.rpartition(_ARRIVAL_MARK)
    if separator and re.fullmatch("-?[0-9]{1,18}", micros):
        return (
            unquote(escaped.replace(_CONTINUATION, "")),
            int(micros),
            file_info.size,
            stored_path,
        )
    return stored_path, file_info.mtime_ns // 1000, file_info.size, stored_path


def _is_internal_file(path: str) -> bool:
    """Return whether the file is in this library's work directory or is a Hadoop checksum of a scraped file."""
    is_checksum = path.endswith(".crc") and re.match(
        SCRAPED_FILE_PATTERN, path.removesuffix(".crc").replace("/.part", "/part")
    )
    return bool(is_checksum) or f"/{WORK_FOLDER}/" in f"/{path}"


def _list_children(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's direct children. PyArrow only lists eagerly, so local directories use ``os.scandir``."""
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(fs.FileSelector(folder))


def _walk_files(
    system: fs.FileSystem, entries: Iterator[fs.FileInfo]
) -> Iterator[fs.FileInfo]:
    """Yield the files in ``entries``, recursing into directories."""
    for entry in entries:
        if entry.is_file:
            yield entry
        elif entry.type == fs.FileType.Directory:
            yield from _walk_files(system, _list_children(system, entry.path))


def _list_partition_files(
    shares: Iterator[pa.RecordBatch], uri: str, tasks: int
) -> Iterator[pa.RecordBatch]:
    system, base = _open_in_task(uri)
    shard_ids = {shard_id for batch in shares for shard_id in batch["id"].to_pylist()}
    root_entries = (
        entry
        for entry in _list_children(system, base)
        if entry.base_name != WORK_FOLDER
    )
    assigned_entries = (
        entry
        for entry in root_entries
        if zlib.crc32(entry.path.encode()) % tasks in shard_ids
    )
    files = (
        (file.path[len(base) + 1 :], file)
        for file in _walk_files(system, assigned_entries)
    )
    for entries in batched(
        (
            _build_listing_entry(path, file)
            for path, file in files
            if not _is_internal_file(path)
        ),
        _NAMES_AT_ONCE,
    ):
        yield pa.record_batch(list(map(list, zip(*entries))), _ENTRIES.names)


def _open_files(
    listing: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    system, base = _open_in_task(uri)

    def read_bytes(stored_path: str) -> bytes | None:
        try:
            with system.open_input_file(f"{base}/{stored_path}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    for batch in listing:
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(batch["size"]) // _BYTES_AT_ONCE)) + 1
        )
        for files in (
            batch[start:stop]
            for start, stop in pairwise([0, *split_indices, len(batch)])
        ):
            contents = pa.array(
                map(read_bytes, files["stored_path"].to_pylist()), pa.binary()
            )
            yield files.append_column("content", contents)


def _move_files(
    listing: Iterator[pa.RecordBatch], uri: str, folder: str
) -> Iterator[pa.RecordBatch]:
    """Move the listed files into ``folder``, skipping missing ones as already moved by an earlier task attempt."""
    system, base = _open_in_task(uri)
    for batch in listing:
        for path in batch["stored_path"].to_pylist():
            if system.get_file_info(f"{base}/{path}").is_file:
                system.create_dir(posixpath.dirname(f"{base}/{folder}/{path}"))
                system.move(f"{base}/{path}", f"{base}/{folder}/{path}")
        yield batch


def _unpack(files: TextBatches, uri: str) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and then rename it, so that task retries are idempotent."""
    system, base = _open_in_task(uri)
    temp_dir = f"{base}/{WORK_FOLDER}/{uuid4().hex}"
    system.create_dir(temp_dir)
    for batch, texts in files:
        for file, text in zip(batch.to_pylist(), texts):
            path = f"{base}/{_encode_path(file['file_path'], file['micros'])}"
            system.create_dir(posixpath.dirname(path))
            with system.open_output_stream(
                f"{temp_dir}/draft", compression=None
            ) as stream:
                stream.write(text.encode())
            system.move(f"{temp_dir}/draft", path)
        yield batch.select(["file_path"])


@dataclass(frozen=True)
class CollectorFolders:
    """Source for all files under ``root``. ``file_path`` is relative to it; ``landed_at`` is the modification time."""

    spark: SparkSession
    root: str

    @classmethod
    def restore(cls, files: DataFrame, root: str) -> "CollectorFolders":
        """Unpack a DataFrame of ``file_path``, ``landed_at`` and ``csv_text`` into a new directory for replay."""
        spark = files.sparkSession
        if filesystem.exists(spark, root):
            raise FileExistsError(root)
        archive_df = files.select(
            "file_path", F.unix_micros("landed_at").alias("micros"), "csv_text"
        )
        unpack = partial(_unpack, uri=filesystem.path_to_uri(spark, root))
        map_texts(
            archive_df, "csv_text", unpack, struct_of(file_path=STRING)
        ).write.format("noop").mode("append").save()
        filesystem.create_text_atomically(spark, f"{root}/{WORK_FOLDER}/restored", "")
        return cls(spark, root)

    def listing(self) -> DataFrame:
        """Return ``file_path``, ``landed_at``, ``size`` and ``stored_path`` for every file, without opening any."""
        tasks = min(self.spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
        list_partition = partial(
            _list_partition_files,
            uri=filesystem.path_to_uri(self.spark, self.root),
            tasks=tasks,
        )
        entries_df = self.spark.range(tasks, numPartitions=tasks).mapInArrow(
            list_partition, _ENTRIES
        )
        return entries_df.select(
            "file_path",
            F.timestamp_micros("micros").alias("landed_at"),
            "size",
            "stored_path",
        )

    def files(self, wanted: Column | None = None) -> DataFrame:
        """Return ``file_path``, ``landed_at`` and ``csv_text`` per file, optionally filtering the listing by ``wanted``.

        ``csv_text`` is null if the file is not valid UTF-8 or was removed after being listed.
        """
        return self._texts(
            self.listing() if wanted is None else self.listing().filter(wanted)
        )

    def arrivals(
        self, manifest_dir: str, files_per_trigger: int, bytes_per_trigger: int
    ) -> DataFrame:
        """Record new and modified files in ``manifest_dir`` and stream its entries with the same columns as ``files``.

        Each manifest file is one micro-batch. It lists at most ``files_per_trigger`` files, whose total size,
        excluding the last file, is less than ``bytes_per_trigger``.
        """
        new_df = self.listing()
        if filesystem.exists(self.spark, manifest_dir):
            known_df = self.spark.read.schema(_LISTING).parquet(
                manifest_dir, recursiveFileLookup=True
            )
            new_df = new_df.join(known_df, _LISTING.names, "left_anti")
        with cached(new_df) as cached_df:
            shard_id = F.pmod(
                F.xxhash64("stored_path"), cached_df.count() // _NAMES_PER_TASK + 1
            )
            arrival_window = Window.partitionBy(shard_id).orderBy(
                "landed_at", "stored_path"
            )
            batch_index = F.floor(
                (F.sum("size").over(arrival_window) - F.col("size")) / bytes_per_trigger
            )
            writer = cached_df.withColumn("step", batch_index).write.option(
                "maxRecordsPerFile", files_per_trigger
            )
            writer.parquet(manifest_dir, mode="append", partitionBy="step")
        reader = self.spark.readStream.schema(_LISTING).options(
            maxFilesPerTrigger=1, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return self._texts(reader.parquet(manifest_dir, recursiveFileLookup=True))

    def lines(self) -> DataFrame:
        """Return ``file_path``, ``line_no`` and ``line_text`` for every line, the input schema of the log reports."""
        texts_df = self._texts(
            self.listing().filter(F.col("size") > 0), decode=F.make_valid_utf8
        )
        lines = F.split(F.regexp_replace("csv_text", r"\r?\n\z", ""), r"\r?\n")
        exploded_df = texts_df.select(
            "file_path", F.posexplode(lines).alias("index", "line_text")
        )
        return exploded_df.select(
            "file_path", (F.col("index") + 1).alias("line_no"), "line_text"
        )

    def contents(self, listing: DataFrame) -> DataFrame:
        """Read each file in ``listing`` and add its bytes as a ``content`` column."""
        # Repartition before reading so that a large collector does not skew one task. Only metadata is shuffled.
        repartitioned_df = listing.repartition(
            self.spark.sparkContext.defaultParallelism, "stored_path"
        )
        open_files = partial(
            _open_files, uri=filesystem.path_to_uri(self.spark, self.root)
        )
        return repartitioned_df.mapInArrow(
            open_files, StructType([*listing.schema, *struct_of(content=BINARY)])
        )

    def withdraw(self, listing: DataFrame, label: str) -> None:
        """Move the files in ``listing`` to the work directory, excluding them from future listings."""
        folder = f"{WORK_FOLDER}/{label}/{uuid4().hex}"
        paths_df = listing.select("stored_path")
        uri = filesystem.path_to_uri(self.spark, self.root)
        moved_df = paths_df.mapInArrow(
            partial(_move_files, uri=uri, folder=folder), paths_df.schema
        )
        moved_df.write.format("noop").mode("append").save()

    def _texts(
        self,
        listing: DataFrame,
        decode: Callable[[Column], Column] = F.try_validate_utf8,
    ) -> DataFrame:
        text = decode(F.col("content").cast(STRING))
        return self.contents(listing).select(
            "file_path", "landed_at", text.alias("csv_text")
        )
