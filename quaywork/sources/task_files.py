"""File access for Python code running inside a task, where no Spark session is available."""

import re

from pyarrow import fs

_LOCATION = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(/.*)", re.DOTALL)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileSystemResolver:
    """Resolves Spark paths to Arrow file systems, caching one connection per file system."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve an absolute path to its Arrow file system and the path within that system."""
        scheme, authority, uri_path = _LOCATION.fullmatch(path).groups()
        if scheme in (None, "file"):
            return fs.LocalFileSystem(), uri_path
        fs_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        if fs_uri not in self._stores:
            self._stores[fs_uri] = fs.FileSystem.from_uri(fs_uri)
        arrow_fs, root = self._stores[fs_uri]
        return arrow_fs, root.rstrip("/") + uri_path

    def open(self, path: str):
        """Open a file for random-access reads."""
        arrow_fs, fs_path = self.locate(path)
        return arrow_fs.open_input_file(fs_path)

    def unpack(self, path: str):
        """Open a file for sequential reads, decompressing it based on its extension."""
        arrow_fs, fs_path = self.locate(path)
        return arrow_fs.open_input_stream(fs_path, compression="detect")

    def length(self, path: str) -> int | None:
        """Return a file's size in bytes, or None if there is no file at `path`."""
        arrow_fs, fs_path = self.locate(path)
        info = arrow_fs.get_file_info(fs_path)
        return info.size if info.is_file else None
