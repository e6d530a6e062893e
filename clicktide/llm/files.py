"""Binary files in the cluster's shared storage, opened from inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[object]:
    """A file that appears under its name only when it is complete.

    A task that is tried again writes the same bytes under the same name, so
    whichever attempt finishes last leaves a whole file.
    """
    storage, place = open_storage(path)
    folder, _, name = place.rpartition("/")
    storage.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with storage.open_output_stream(draft) as out:
        yield out
    storage.move(draft, place)
