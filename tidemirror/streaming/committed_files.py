"""Parquet files that readers see all at once.

Tasks write files into ``data/``.  When all of them have ended, their names go
into one list in ``commits/``, which is moved into place in one step.  Readers
open listed files only, so the files of a failed task are never seen, and a
batch that was written before can be recognised by its list.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidemirror.streaming.sinks import _filesystem


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class CommittedFiles(DataSource):
    """Data source ``committed_files`` with the options ``path`` and ``batch`` (a unique name)."""

    @classmethod
    def name(cls) -> str:
        return "committed_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return CommittedFilesWriter(self.options["path"], self.options["batch"])


class CommittedFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, batch: str):
        self.folder, self.batch = folder, batch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Runs in each task: write its rows to a file of its own."""
        first = next(iterator, None)
        if first is None:
            return WrittenFiles([])
        files, base = _filesystem(self.folder)
        files.create_dir(f"{base}/data", recursive=True)
        name = f"{self.batch}-{uuid.uuid4().hex}.parquet"
        with files.open_output_stream(f"{base}/data/{name}") as out, pq.ParquetWriter(out, first.schema) as writer:
            writer.write_batch(first)
            for batch in iterator:
                writer.write_batch(batch)
        return WrittenFiles([name])

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        """Runs once all tasks have ended."""
        files, base = _filesystem(self.folder)
        files.create_dir(f"{base}/commits", recursive=True)
        draft = f"{base}/commits/.{self.batch}-{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as out:
            out.write(json.dumps([name for m in messages if m for name in m.names]).encode())
        files.move(draft, f"{base}/commits/{self.batch}.json")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Runs if a task has failed for good: remove what the others wrote."""
        files, base = _filesystem(self.folder)
        for name in [name for m in messages if m for name in m.names]:
            files.delete_file(f"{base}/data/{name}")


def is_committed(folder: str, batch: str) -> bool:
    files, base = _filesystem(folder)
    return files.get_file_info(f"{base}/commits/{batch}.json").type == fs.FileType.File


def is_written(folder: str) -> bool:
    """True if Spark has written the whole folder, which it marks at the end."""
    files, base = _filesystem(folder)
    return files.get_file_info(f"{base}/_SUCCESS").type == fs.FileType.File


def committed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of committed batches.  The driver reads the lists, a short name for each file."""
    files, base = _filesystem(folder)
    names = []
    for info in files.get_file_info(fs.FileSelector(f"{base}/commits", allow_not_found=True)):
        if info.path.endswith(".json"):
            with files.open_input_stream(info.path) as listed:
                names += json.loads(listed.read())
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/data/{name}" for name in names])
