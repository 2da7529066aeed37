"""Versions of a set of tables that switch together.

A store is a folder that every executor can reach:

    data/<table>/<run>/        files of one table, written once and never changed
    versions/<number>.json     one version: for each table its folder, with every file and its size

A version exists once its file is complete, and that file is written last.  Until then readers see the
version before, however far the data has been written or copied.  Publishing one small file switches all
tables at once on any file system, without renaming data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewarden.sources.files import child_names, create_text, data_sizes, read_text


class IncompleteSnapshot(RuntimeError):
    """Files of a published version are missing or differ in size."""


class ConflictingVersion(RuntimeError):
    """Another writer published first."""


@dataclass(frozen=True)
class Version:
    """What one version consists of: for each table its folder and the sizes of its files."""

    number: int
    tables: Mapping[str, tuple[str, Mapping[str, int]]]


class SnapshotStore:
    """Tables under ``root``, read and replaced as whole versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _numbers(self) -> list[int]:
        names = child_names(self.spark, f"{self.root}/versions")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and name[:1].isdigit())

    def current(self) -> Version | None:
        """The latest complete version; one whose file was cut off counts as never published."""
        for number in reversed(self._numbers()):
            try:
                found = json.loads(read_text(self.spark, f"{self.root}/versions/{number:010d}.json"))
            except json.JSONDecodeError:
                continue
            return Version(number, {name: (entry["folder"], entry["files"]) for name, entry in found.items()})
        return None

    def stage(self, name: str, rows: DataFrame) -> str:
        """Write the next state of a table.  Nobody reads it before :meth:`publish`."""
        folder = f"data/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, folders: Mapping[str, str], after: Version | None = None) -> Version:
        """Make staged ``folders`` (by table) current together; all other tables stay as in ``after``.

        ``after`` is the version that the staged tables were made from, null for none.  If another writer has
        published since, nothing changes and :class:`ConflictingVersion` is raised.
        """
        latest = self.current()
        if (latest and latest.number) != (after and after.number):
            raise ConflictingVersion(f"version {latest.number if latest else None} is current, not {after.number if after else None}")
        tables = dict(after.tables) if after else {}
        tables |= {name: (folder, data_sizes(self.spark, f"{self.root}/{folder}")) for name, folder in folders.items()}
        number = max(self._numbers(), default=0) + 1
        text = json.dumps({name: {"folder": folder, "files": files} for name, (folder, files) in tables.items()})
        if not create_text(self.spark, f"{self.root}/versions/{number:010d}.json", text):
            raise ConflictingVersion(f"version {number} was published at the same time")
        return Version(number, tables)

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table of ``version``, or of the current one, if all its files are there."""
        version = version or self.current()
        if version is None or name not in version.tables:
            raise KeyError(f"{self.root} has no published table {name}")
        folder, files = version.tables[name]
        if data_sizes(self.spark, f"{self.root}/{folder}") != files:
            raise IncompleteSnapshot(f"{self.root}/{folder} does not hold the files of version {version.number}")
        return self.spark.read.parquet(f"{self.root}/{folder}")
