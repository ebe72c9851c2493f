"""Atomic write-then-publish commits for Parquet tables.

Overwriting partitions in place is not atomic. If a load failed partway, the next run would resume
from the table's latest date and skip the missing days. Instead, Spark writes the new partitions to
a new folder, and a small manifest file then maps each date to its folder. Files are never deleted.

    <path>/write=<number>-<id>/date=<date>/*.parquet
    <path>/versions/<number>.json
"""

import json
import logging
import uuid
from contextlib import closing
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

# Partition column that Spark infers from the names of the write folders.
WRITE = "write"
# Name of the single partition of a table that is not partitioned by date.
UNDATED_PARTITION = ""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """Manifest mapping each partition's date string to its folder. Version 0 means unpublished.

    ``rows_per_date`` is an estimate used to size Parquet pages. ``mark`` is metadata from the
    writing job that must be committed atomically with the data.
    """

    number: int = 0
    layout: str = ""
    partitions: dict[str, str] = field(default_factory=dict)
    buckets: int | None = None
    rows_per_date: int = 0
    mark: str | None = None
    table_id: str = ""

    @property
    def stamp(self) -> str:
        """Version identifier that stays unique even if the table is recreated at the same path."""
        return f"{self.table_id}/{self.number}"

    def written_after(self, stamp: str | None) -> set[str]:
        """Return the partitions written after the version identified by ``stamp``."""
        table_id, _, version_text = (stamp or "").rpartition("/")
        base_version = (
            int(version_text) if version_text and table_id == self.table_id else 0
        )
        return {
            name
            for name, folder in self.partitions.items()
            if int(folder.removeprefix(f"{WRITE}=").partition("-")[0]) > base_version
        }


class VersionedFolder:
    """A folder on any Hadoop file system, with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def current(self) -> Version:
        """Return the latest published version."""
        version_number = self._latest_number()
        if not version_number:
            return Version()
        with closing(self._files.open(self._version_file(version_number))) as stream:
            return Version(**json.loads(bytes(stream.readAllBytes())))

    @staticmethod
    def fresh_folder(version_number: int) -> str:
        """Return a folder name for ``version_number`` that is unique to this write attempt."""
        return f"{WRITE}={version_number}-{uuid.uuid4().hex}"

    def publish(self, version: Version) -> None:
        """Make ``version`` the current one, unless another writer has taken its number."""
        temp_path = self._at(f"versions/{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(asdict(version)).encode())
        manifest_path = self._version_file(version.number)
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(
                f"{self.path} was changed by another writer; run the job again"
            )
        _log.info("published version %d of %s", version.number, self.path)

    def folders(self, pattern: str) -> list[str]:
        """List the subfolders that match a glob pattern.

        Paths are fetched from the JVM as a single string, because one Py4J call per date would take
        longer than a small load itself.
        """
        statuses = self._files.globStatus(self._at(pattern))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [
            path.removeprefix(f"{self.path}/")
            for path in joined_paths.split("\0")
            if path
        ]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, relying on consecutive numbering."""
        latest, step = 0, 1
        while self._files.exists(self._version_file(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if self._files.exists(self._version_file(latest + step)):
                latest += step
        return latest

    def _version_file(self, version_number: int):
        return self._at(f"versions/{version_number:010d}.json")

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
