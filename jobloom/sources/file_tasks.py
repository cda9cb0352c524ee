"""Executor-side file I/O: opening zip archives, extracting members and reading byte ranges.

All I/O is streamed, so no file has to fit in memory. The module is pickled by value with the tasks
that use it, so the package does not need to be installed on the executors.
"""

import hashlib
import io
import lzma
import re
import shutil
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.session import get_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
MAX_NAME_LENGTH = 200

# Errors that zipfile raises for truncated, corrupt, encrypted or non-zip content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_URI = re.compile(r"(?P<scheme>\w+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}

_CLOSED_CELL = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_CLOSED_CELLS = re.compile(_CLOSED_CELL + rb"(?:[,\n]" + _CLOSED_CELL + rb")*+")


class StorageError(Exception):
    """A read from storage failed. Unlike corrupt content, this fails the task so that Spark retries it."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises ``StorageError`` on read failures to distinguish them from decompression errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def size(self) -> int:
        return self._file.size()

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def map_files(
    files: DataFrame,
    func: Callable[[dict], Iterator[dict]],
    schema: StructType,
    batch_rows: int = 256,
) -> DataFrame:
    """Apply ``func`` to each row. Output columns that it does not yield are passed through from the input row."""
    arrow_schema = to_arrow_schema(schema)
    if "zip_bytes" not in files.columns:
        # Path rows are tiny but expensive to process, and Spark would otherwise put them all in one partition.
        files = files.repartition(get_task_count(files.sparkSession))

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                passthrough = {name: row.get(name) for name in arrow_schema.names}
                yield from (passthrough | result for result in func(row))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(process_rows(batches), batch_rows):
            yield pa.RecordBatch.from_pylist(list(rows), schema=arrow_schema)

    return files.mapInArrow(process_partition, schema)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to its file system and the path within it."""
    parts = _URI.fullmatch(uri)
    root = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['host'] or ''}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, prefix = _file_systems[root]
    return file_system, prefix.rstrip("/") + parts["path"]


def _open(uri: str) -> BinaryIO:
    file_system, path = locate(uri)
    return io.BufferedReader(
        _StoredFile(file_system.open_input_file(path)), BUFFER_BYTES
    )


def _open_archive(archive: dict) -> BinaryIO:
    if "zip_bytes" in archive:
        return io.BytesIO(archive["zip_bytes"])
    stream = _open(archive["zip_path"])
    if stream.raw.size() > BUFFER_BYTES:
        return stream
    # zipfile seeks before the start of a very small archive, which only an in-memory buffer allows.
    with stream:
        return io.BytesIO(stream.read())


def safe_name(name: str) -> str:
    """Encode a name as a single non-hidden path segment without collisions. Ordinary names are unchanged."""
    encoded = quote(name, safe=" ") or "%"
    if encoded[0] in "._":
        encoded = f"%{ord(encoded[0]):02X}{encoded[1:]}"
    if len(encoded) > MAX_NAME_LENGTH:
        encoded = f"%-{hashlib.sha256(name.encode()).hexdigest()}-{encoded[-32:]}"
    return encoded


def inspect_archive(archive: dict, member_glob: str) -> Iterator[dict]:
    """Validate every member, and yield either the top-level members matching ``member_glob`` or the error."""
    members = []
    with _open_archive(archive) as stream:
        try:
            with zipfile.ZipFile(stream) as zip_file:
                for index, info in enumerate(zip_file.infolist()):
                    with zip_file.open(info) as member:
                        digest = hashlib.file_digest(member, "sha256").hexdigest()
                    name = info.orig_filename
                    if (
                        fnmatchcase(name, member_glob)
                        and "/" not in name
                        and "\\" not in name
                    ):
                        members.append((index, name, info.file_size, digest))
        except _CORRUPTION_ERRORS as error:
            yield {"problem": f"{type(error).__name__}: {error}", "members": []}
        else:
            yield {"problem": None, "members": members}


def unpack_members(archive: dict, root: str) -> Iterator[dict]:
    """Extract the selected members under ``root``, writing each file atomically."""
    folder_uri = f"{root}/{safe_name(archive['folder'])}"
    file_system, folder_path = locate(folder_uri)
    file_system.create_dir(folder_path)
    with _open_archive(archive) as stream, zipfile.ZipFile(stream) as zip_file:
        for member in archive["members"]:
            name = safe_name(member["file_name"])
            temp_path = f"{folder_path}/.{uuid.uuid4().hex}"
            with (
                zip_file.open(zip_file.infolist()[member["member_no"]]) as source,
                file_system.open_output_stream(temp_path) as target,
            ):
                shutil.copyfileobj(source, target, BUFFER_BYTES)
            file_system.move(temp_path, f"{folder_path}/{name}")
            yield member | {"path": f"{folder_uri}/{name}"}


def _ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    return not _CLOSED_CELLS.fullmatch(b'"' + lines if starts_in_quotes else lines)


def _is_record_boundary(line: bytes, multiline: bool) -> bool:
    """Return whether this line ends a record regardless of the preceding quote state."""
    return not multiline or not (
        _ends_in_quotes(line, True) or _ends_in_quotes(line, False)
    )


def _read_header(stream: BinaryIO, multiline: bool) -> bytes:
    header, in_quotes = b"", False
    for line in stream:
        line = line if header else line.removeprefix("\N{BYTE ORDER MARK}".encode())
        header += line
        in_quotes = multiline and _ends_in_quotes(line, in_quotes)
        if not in_quotes and line not in (b"\n", b"\r\n"):
            break
    return header


def _seek_record_boundary(
    stream: BinaryIO, start: int, end: int, multiline: bool
) -> bool:
    """Seek past the first record boundary line that starts in the range, and return whether one was found."""
    stream.seek(start - 1)
    stream.readline()
    while stream.tell() < end and (line := stream.readline()):
        if _is_record_boundary(line, multiline):
            return True
    return False


def _all_quotes_closed(lines: bytes) -> bool:
    """Return whether ``lines`` ends outside a quoted cell, regardless of how stray quotes are interpreted."""
    last_quote = lines.rfind(b'"')
    return last_quote < 0 or _is_record_boundary(
        lines[lines.rfind(b"\n", 0, last_quote) + 1 :], multiline=True
    )


def read_csv_range(
    file: dict, range_bytes: int, block_bytes: int = BLOCK_BYTES, repair: bool = False
) -> Iterator[dict]:
    """Yield the records in one byte range as small CSV blocks, each prefixed with the file's header.

    A task starting in the middle of a ``multiline`` file cannot know whether it is inside a quoted cell. It starts
    after the first unambiguous record boundary, and the previous task reads up to that same boundary. With
    ``repair``, blocks also end only at unambiguous boundaries. The first range yields at least the header.
    """
    start = file["range_start"]
    end = file["range_start"] + range_bytes
    multiline = file["multiline"]
    with _open(file["path"]) as stream:
        header = _read_header(stream, multiline)
        if start == 0 and not stream.peek(1):
            yield {"csv_text": header.decode(errors="replace")}
        finished = start > 0 and not _seek_record_boundary(
            stream, max(start, stream.tell()), end, multiline
        )
        block, in_quotes = bytearray(), False
        while not finished:
            remaining_bytes = end - stream.tell()
            # Read whole lines: in bulk inside the range, then one at a time past its end.
            lines = (
                stream.read(max(min(remaining_bytes - 1, block_bytes), 0))
                + stream.readline()
            )
            block += lines
            if b'"' in lines and multiline:
                in_quotes = (
                    not _all_quotes_closed(lines)
                    if repair
                    else _ends_in_quotes(lines, in_quotes)
                )
            finished = not lines or (
                remaining_bytes <= 0 and _is_record_boundary(lines, multiline)
            )
            if block and (finished or (len(block) >= block_bytes and not in_quotes)):
                yield {"csv_text": (header + block).decode(errors="replace")}
                block.clear()
