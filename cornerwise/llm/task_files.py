"""Resolve Spark folder URIs to PyArrow file systems for use in Python workers."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyarrow.fs import FileSystem

from cornerwise.sources.folders import Folder

_PROBE_FILE = "_reachable"

# Maps a folder's Spark URI to the PyArrow file system and path that tasks use to access it.
FileSystemResolver = Callable[[str], tuple[FileSystem, str]]


def reach_by_scheme(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a built-in PyArrow file system and path, translating Hadoop's S3 and Azure schemes."""
    return FileSystem.from_uri(re.sub("^wasb", "abfs", re.sub("^s3[an]:", "s3:", uri)))


def resolve_shared_folder(
    uri: str, resolver: FileSystemResolver
) -> tuple[FileSystem, str]:
    """Resolve a folder that passed `require_reachable`, raising `OSError` if this host cannot access it."""
    try:
        fs, path = resolver(uri)
        fs.open_input_file(f"{path}/{_PROBE_FILE}").close()
    except (pa.ArrowException, OSError) as error:
        raise OSError(
            f"PyArrow cannot reach {uri}; pass a file system for it as `reach`"
        ) from error
    return fs, path


def require_reachable(folder: Folder, resolver: FileSystemResolver) -> None:
    """Write a probe file through Spark and raise `OSError` if the resolved file system cannot open it."""
    folder.touch(_PROBE_FILE)
    resolve_shared_folder(folder.uri(), resolver)
