"""Lightweight file operations on any file system that Spark is configured for."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Match names from ``generate_unique_name`` and the output files of a write, respectively.
UNIQUE_NAME_PATTERN = re.compile(r"[0-9]{8}T[0-9]{6}-[0-9a-f]{12}")
OUTPUT_FILE_PATTERN = re.compile(
    r"part-[0-9]{5,}-[0-9a-f-]{36}.*|_SUCCESS|_schema\.json"
)

# Folders claimed by this process, with their claim times. The process may delete only these.
_claimed: dict[str, datetime] = {}


class DataFile(NamedTuple):
    """Metadata for a data file. ``name`` is relative to the folder that listed it."""

    name: str
    n_bytes: int
    modified: datetime


def generate_unique_name() -> str:
    """Return a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Folder:
    """Hadoop FileSystem wrapper for listings and small JSON files. All data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's absolute, percent-encoded URI."""
        return self._fs.makeQualified(self._at()).toUri().toString()

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        parent = urlsplit(self.uri)
        child = urlsplit(other.uri)
        return parent[:2] == child[:2] and f"{child.path}/".startswith(
            f"{parent.path.rstrip('/')}/"
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or ``name`` within it, exists."""
        return self._fs.exists(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted subfolder names of this folder or of ``name``, or an empty list if it is missing."""
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def unique_subfolders(self, prefix: str) -> list[str]:
        """List the subfolders that match the naming scheme used by ``claim``."""
        names = (name for name in self.subfolders() if name.startswith(prefix))
        return [
            name
            for name in names
            if UNIQUE_NAME_PATTERN.fullmatch(name.removeprefix(prefix))
        ]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in the folder matches a glob pattern."""
        return bool(self._fs.globStatus(self._at(pattern)))

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._at()).hasNext()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, which may be a glob pattern."""
        matches = self._fs.globStatus(self._at()) or ()
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def copy_to(self, name: str, destination: "Folder") -> None:
        """Copy a subfolder of small files, if it exists, to the same name under ``destination``."""
        if self.exists(name):
            file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
            delete_source = False
            file_util.copy(
                self._fs,
                self._at(name),
                destination._fs,
                destination._at(name),
                delete_source,
                self._fs.getConf(),
            )

    def modified(self, name: str) -> datetime:
        """Return a file's modification time."""
        return datetime.fromtimestamp(
            self._fs.getFileStatus(self._at(name)).getModificationTime() / 1000, UTC
        )

    def files(self, name: str) -> list[DataFile]:
        """Recursively list the files under the subfolder ``name`` that match ``OUTPUT_FILE_PATTERN``."""
        data_files = []
        for status in self._fs.listStatus(self._at(name)):
            child = status.getPath().getName()
            if status.isDirectory():
                data_files += self.files(f"{name}/{child}")
            elif OUTPUT_FILE_PATTERN.fullmatch(child):
                modified = datetime.fromtimestamp(
                    status.getModificationTime() / 1000, UTC
                )
                data_files.append(
                    DataFile(f"{name}/{child}", status.getLen(), modified)
                )
        return data_files

    def claim(self, prefix: str) -> str:
        """Generate a unique subfolder name for an upcoming write and register it as owned by this process."""
        name = prefix + generate_unique_name()
        _claimed[f"{self.path}/{name}"] = datetime.now(UTC)
        return name

    def claimed_at(self, name: str) -> datetime | None:
        """Return when this process claimed the top-level subfolder in the path ``name``, or None if it did not."""
        parts = name.split("/")
        return None if ".." in parts else _claimed.get(f"{self.path}/{parts[0]}")

    def release(self, name: str) -> None:
        """Delete the output files under a folder owned by this process, then remove any folders left empty."""
        if not self.claimed_at(name):
            raise PermissionError(f"{self.path}/{name} was not written by this run")
        for file in self.files(name):
            self._fs.delete(self._at(file.name), False)
        self._prune(name.partition("/")[0])

    def _prune(self, name: str) -> None:
        for child in self.subfolders(name):
            self._prune(f"{name}/{child}")
        if all(
            status.getPath().getName() == "_SUCCESS"
            for status in self._fs.listStatus(self._at(name))
        ):
            self._fs.delete(self._at(f"{name}/_SUCCESS"), False)
            self._fs.delete(self._at(name), False)

    def change_suffix(self, old: str, new: str) -> None:
        """Rename newly written files from suffix ``old`` to ``new`` so the extension matches their format."""
        for status in self._fs.listStatus(self._at()):
            name = status.getPath().getName()
            if name.endswith(old) and not self._fs.rename(
                status.getPath(), self._at(name.removesuffix(old) + new)
            ):
                raise OSError(f"cannot rename {self.path}/{name}")

    def create_temporary(self) -> None:
        """Create the folder, which must not exist yet, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Atomically create a new JSON file."""
        temp_path = self._at(f".draft-{generate_unique_name()}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(
                f"another writer has already published {self.path}/{name}"
            )


class VersionLog:
    """A log of numbered JSON files, such as lists of active data folders. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_versions")

    @staticmethod
    def _name(version_number: int) -> str:
        return f"{version_number:010d}.json"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version's number and content, or ``(0, {})`` if the log is empty."""
        # Version numbers are contiguous, so an exponential search finds the latest without a full listing.
        low, high = 0, 1
        while self._folder.exists(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(self._name(mid)):
                low = mid
            else:
                high = mid
        return low, self.read(low)

    def read(self, version_number: int) -> dict:
        """Return the content of a version. Version 0 is empty."""
        return (
            self._folder.read_json(self._name(version_number)) if version_number else {}
        )

    def last_published(self) -> datetime | None:
        """Return the latest version's commit time, or None if the log is empty."""
        version_number, _ = self.latest()
        return (
            self._folder.modified(self._name(version_number))
            if version_number
            else None
        )

    def current_since(self, cutoff: datetime) -> Iterator[dict]:
        """Yield the content of each version that was current at or after ``cutoff``, newest first."""
        for version_number in range(self.latest()[0], 0, -1):
            yield self._folder.read_json(self._name(version_number))
            if self._folder.modified(self._name(version_number)) <= cutoff:
                return

    def publish(self, base_version: int, content: dict) -> None:
        """Commit the version after ``base_version``. Fails if another writer has already committed it."""
        self._folder.publish_json(self._name(base_version + 1), content)


@contextmanager
def new_build(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new export folder under ``path`` and publish it as the latest build on success."""
    version_log = VersionLog(spark, path)
    build_name = Folder(spark, path).claim("build=")
    version_number, _ = version_log.latest()
    yield f"{path}/{build_name}"
    version_log.publish(version_number, {"build": build_name})


def get_latest_build_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest completed export under ``path``."""
    _, version = VersionLog(spark, path).latest()
    if not version:
        raise FileNotFoundError(f"nothing has been exported to {path}")
    return f"{path}/{version['build']}"
