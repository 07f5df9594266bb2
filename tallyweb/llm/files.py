"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def new_file(folder: str, name: str) -> tuple[str, BinaryIO]:
    """Open a new file in a folder given as a URI or absolute path; returns its address too.

    The name is unique to the attempt, so a task that runs twice never touches the files of
    the other attempt. Callers keep the addresses that come back as rows of the tasks that
    succeeded, and ignore other files.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}-{name}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(address: str) -> BinaryIO:
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)
