"""Local, HDFS and S3 paths behind one file-system interface."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import unquote, urlparse


def filesystem(root: str):
    """The ``pyarrow.fs`` file system that holds ``root``, and the path in it."""
    import pyarrow.fs as pafs

    parsed = urlparse(root)
    if parsed.scheme == "":
        return pafs.LocalFileSystem(), root
    if parsed.scheme == "file":
        return pafs.LocalFileSystem(), unquote(parsed.path)
    if parsed.scheme == "s3a":
        root = "s3" + root[3:]
    return pafs.FileSystem.from_uri(root)


def is_folder(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, local = filesystem(path)
    return fs.get_file_info(local).type == pafs.FileType.Directory


def exists(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, local = filesystem(path)
    return fs.get_file_info(local).type != pafs.FileType.NotFound


class HiddenFile:
    """A file that gets its name once it is complete; until then readers skip it, as its name starts with a dot."""

    def __init__(self, fs, path: str):
        self.fs, self.path = fs, path
        folder, leaf = posixpath.split(path)
        fs.create_dir(folder, recursive=True)
        self.hidden = posixpath.join(folder, f".{leaf}.{uuid.uuid4().hex}.tmp")
        self.stream = fs.open_output_stream(self.hidden)

    def publish(self) -> None:
        self.stream.close()
        self.fs.move(self.hidden, self.path)
