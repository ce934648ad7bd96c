"""Files that tasks open themselves, in the folder that all machines share."""

from __future__ import annotations

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, as Spark writes it, and the path in it."""
    scheme, colon, path = uri.partition(":")
    if not colon:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{ {'s3a': 's3'}.get(scheme, scheme) }:{path}")
