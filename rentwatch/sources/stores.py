"""Folders on storage that all executors share, opened from Python tasks."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs

# Schemes that Hadoop's file systems and Arrow's name differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def store_uri(folder: str) -> str:
    """A folder as Spark names it, in the form that Arrow's file systems know."""
    scheme, colon, place = folder.partition(":")
    if not colon or "/" in scheme:
        return f"file://{folder}"
    if scheme == "file":
        return f"file:///{place.lstrip('/')}"
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{place}"


def open_store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path there."""
    uri = store_uri(folder)
    if uri.startswith("file://"):
        # Spark's names are not URL-encoded, so a blank or a percent sign in one stands for itself.
        return pa.fs.LocalFileSystem(), uri.removeprefix("file://")
    return pa.fs.FileSystem.from_uri(uri)
