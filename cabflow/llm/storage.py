"""Files in the cluster's shared folder, written and read by tasks.

Tasks reach the folder through ``pyarrow.fs``, so it may be a mounted disk,
HDFS or an object store.  A file appears under its final name only when it is
whole: tasks write to a name of their own and move it at the end, so a task
that is run again after the loss of an executor replaces the same file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of ``path`` and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@contextmanager
def new_file(path: str) -> Iterator:
    """A writable binary stream that becomes ``path`` when the block succeeds."""
    filesystem, target = open_filesystem(path)
    folder, _, name = target.rpartition("/")
    filesystem.create_dir(folder, recursive=True)
    attempt = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(attempt) as out:
        yield out
    filesystem.move(attempt, target)


def open_file(path: str):
    """A seekable binary reader of ``path``."""
    filesystem, target = open_filesystem(path)
    return filesystem.open_input_file(target)
