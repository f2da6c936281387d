"""File-system access from Python workers and the driver, through ``pyarrow.fs``.

Python workers cannot reach Hadoop's ``FileSystem``; ``pyarrow.fs`` reaches the same
stores (local disks, HDFS, object stores) from any process.  Writes go to an
attempt-specific name and are then renamed, so a retried task never leaves a partial
file behind.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs as pafs
from pyspark import SparkContext


def default_root() -> str:
    """The default file system of the running Spark application, as its settings name it.

    Tasks do not see these settings, so the driver hands them whole URIs.
    """
    context = SparkContext._active_spark_context
    return (context and context._jsc.hadoopConfiguration().get("fs.defaultFS")) or "file:///"


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a URI, or of a path on the default file system."""
    uri = as_uri(uri)
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(uri)


def prefix_of(uri: str) -> str:
    """The scheme and authority of ``uri`` (what ``resolve`` strips from its path)."""
    uri = as_uri(uri)
    _, p = resolve(uri)
    return uri[: len(uri) - len(p)] if uri.endswith(p) else "file://"


def join(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def as_uri(path: str) -> str:
    """A path without a scheme as a URI on the default file system; URIs are returned unchanged.

    Relative paths start at the working folder on a local disk, else at the user's home folder.
    """
    if path.startswith("file:") or "://" in path:
        return path
    root = default_root()
    if root.startswith("file:"):
        return "file://" + os.path.abspath(path)
    if not path.startswith("/"):
        path = f"/user/{SparkContext._active_spark_context.sparkUser()}/{path}"
    return root.rstrip("/") + path


def make_dirs(uri: str) -> None:
    fs, p = resolve(uri)
    fs.create_dir(p, recursive=True)


def exists(uri: str) -> bool:
    fs, p = resolve(uri)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def write_bytes_atomic(uri: str, data: bytes) -> None:
    """Write ``data`` to ``uri`` via a unique temporary name and a rename."""
    fs, p = resolve(uri)
    parent = p.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, p)


def replace_file(src_uri: str, dst_uri: str) -> None:
    """Move ``src`` over ``dst`` (same file system), replacing an earlier ``dst``."""
    fs, src = resolve(src_uri)
    _, dst = resolve(dst_uri)
    fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    fs.move(src, dst)


def remove_own_dir(uri: str) -> None:
    """Remove a folder this process created in the same run (never a caller's path)."""
    fs, p = resolve(uri)
    if fs.get_file_info(p).type == pafs.FileType.Directory:
        fs.delete_dir(p)


def fresh_dir(parent_uri: str, prefix: str) -> str:
    """Create and return a new, uniquely named folder below ``parent_uri``."""
    uri = join(as_uri(parent_uri), f"{prefix}-{uuid.uuid4().hex[:12]}")
    make_dirs(uri)
    return uri
