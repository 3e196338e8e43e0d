"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        """The parent folder, or the same path if this is a root."""
        return Location(
            self.spark, (self._handle.getParent() or self._handle).toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return sorted entry names excluding dotfiles, or an empty list for a missing folder."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith("."))

    def count(self, pattern: str = "*") -> int:
        """Count the entries in this folder that match a glob pattern."""
        if not self.exists():
            return 0
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._file_system.listStatus(self._handle, glob_filter))

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._handle):
            raise OSError(f"cannot make the folder {self.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file, raising `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._handle, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._handle, self._handle):
            raise OSError(f"cannot create {self.path}")


class OwnedFolder(Location):
    """A folder created by this process. The process may only delete folders it owns."""

    _made: ClassVar[set[str]] = set()

    @classmethod
    def make(cls, parent: Location, name: str) -> OwnedFolder:
        folder = cls(parent.spark, (parent / name).path)
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.make_folder()
        cls._made.add(folder.qualified())
        return folder

    @classmethod
    def at(cls, location: Location) -> OwnedFolder | None:
        """Return the folder if this process created it or one of its ancestors, otherwise None."""
        path = f"{location.qualified()}/"
        is_owned = any(
            path.startswith(f"{owned_path}/") for owned_path in tuple(cls._made)
        )
        return cls(location.spark, location.path) if is_owned else None

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
        self._made.add(target.qualified())

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._handle)


class JsonStateStore:
    """A small JSON object stored in a folder. Each save adds a version; loads read the latest."""

    def __init__(self, folder: Location):
        self._folder = folder

    def load(self) -> dict | None:
        """Return the latest saved value, or None if nothing has been saved."""
        version = self._last_number()
        return json.loads(self._file(version).read_text()) if version else None

    def save(self, value: dict) -> None:
        self._file(self._last_number() + 1).create(json.dumps(value, indent=1))

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:06d}.json"

    def _last_number(self) -> int:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)
