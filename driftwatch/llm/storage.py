"""Opening files in the shared storage from within tasks."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file in ``folder`` and its address.

    Every attempt of a task writes a file of its own; only the addresses that
    successful attempts return are read later.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_stream(uri: str) -> NativeFile:
    system, path = _locate(uri)
    return system.open_input_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    system, path = _locate(uri)
    return system.open_input_file(path)
