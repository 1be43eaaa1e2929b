"""A streaming source of text files that are still being written.

Its offset is how many bytes of each file were read, which a stream keeps in its
checkpoint, so every line is delivered once.  A line belongs to the range of bytes that
holds its line feed: one that is cut by the end of a round waits for the rest.  Ranges are
bounded and read in parallel, whatever the length of a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "growing_text"
SCHEMA = "file_path string, position long, raw binary"
#: Bytes that a task reads, and that it holds at a time.
RANGE, CHUNK = 128 << 20, 1 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the folder's path in it; Spark writes local ones as ``file:/``."""
    found, root = fs.FileSystem.from_uri("/" + folder.removeprefix("file:").lstrip("/") if folder.startswith("file:") else folder)
    return found, root.rstrip("/")


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int


def lines_ending_in(file: pa.NativeFile, start: int, end: int, chunk: int = CHUNK) -> Iterator[tuple[int, bytes]]:
    """(position, line) of the lines whose line feed lies from ``start`` to before ``end``."""
    begin, parts = start, []
    while begin > 0:  # back to the end of the line before
        size = min(chunk, begin)
        file.seek(begin - size)
        part = file.read(size)
        cut = part.rfind(b"\n") + 1
        parts.insert(0, part[cut:])
        begin -= size - cut
        if cut:
            break
    file.seek(start)
    at = start
    while at < end:
        block = file.read(min(chunk, end - at))
        if not block:
            raise OSError(f"a file has become shorter than {end} bytes")
        at += len(block)
        first, *others = block.split(b"\n")
        parts.append(first)
        for part in others:
            line = b"".join(parts)
            yield begin, line
            begin, parts = begin + len(line) + 1, [part]


class GrowingFiles(DataSource):
    """Files in the folder ``path`` and below; paths are relative to it."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingReader(self.options["path"], int(self.options.get("range", RANGE)))


class GrowingReader(DataSourceStreamReader):
    def __init__(self, folder: str, size: int):
        self.folder, self.size = folder, size

    def _opened(self) -> tuple[fs.FileSystem, str]:
        found, root = open_folder(self.folder)
        return found, root + "/"

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        found, root = self._opened()
        files = found.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return {f.path.removeprefix(root): f.size for f in sorted(files, key=lambda f: f.path) if f.is_file and f.base_name[0] not in "._"}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        ranges = []
        for path, size in end.items():
            done = start.get(path, 0)
            if size < done:
                raise ValueError(f"{path} has become shorter; its lines can't be told from those already read")
            ranges += [ByteRange(path, at, min(at + self.size, size)) for at in range(done, size, self.size)]
        return ranges

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        found, root = self._opened()
        rows, held = [], 0
        with found.open_input_file(root + partition.path) as file:
            for row in lines_ending_in(file, partition.start, partition.end):
                rows.append(row)
                held += len(row[1]) + 64
                if held > CHUNK:
                    yield _batch(partition.path, rows)
                    rows, held = [], 0
        yield _batch(partition.path, rows)


def _batch(path: str, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    positions, lines = zip(*rows) if rows else ((), ())
    columns = [pa.array([path] * len(rows), pa.string()), pa.array(positions, pa.int64()), pa.array(lines, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["file_path", "position", "raw"])


def growing_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the files in ``folder`` and below as they are appended: their bytes
    without the line feed, and the position of the first one in its file.

    ``folder`` is a URI or an absolute path that PyArrow can open on every executor.
    Files only grow; names that start with a dot or underscore are left out.
    """
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format(FORMAT).option("path", folder).load()
