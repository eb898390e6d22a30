"""File access for Python tasks, which cannot reach the JVM and use PyArrow file systems instead."""

import re

from pyarrow.fs import FileSystem

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``Folder.qualified`` to a PyArrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", path
    ).groups("")
    fs, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return fs, root.rstrip("/") + uri_path
