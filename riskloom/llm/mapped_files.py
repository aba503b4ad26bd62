"""Helpers for tasks to write and memory-map Arrow IPC files on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def memory_map_table(uri: str) -> pa.Table:
    """Load an Arrow table, memory-mapping it on a locally mounted filesystem and reading it into memory otherwise."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return pa.ipc.open_file(source).read_all()


@contextmanager
def write_and_map(table: pa.Table, uri: str, keep: bool) -> Iterator[pa.Table]:
    """Write the table to a temporary file unique to this attempt, and yield it memory-mapped.

    If the ``with`` block succeeds and ``keep`` is set, the file is renamed to ``uri``; otherwise it is deleted. This
    ensures that a failed or duplicate task attempt never leaves a partial file at ``uri``.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    suffix = f".{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path + suffix) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    should_commit = False
    try:
        yield memory_map_table(uri + suffix)
        should_commit = keep
    finally:
        if should_commit:
            filesystem.move(path + suffix, path)
        else:
            filesystem.delete_file(path + suffix)
