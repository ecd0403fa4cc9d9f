"""Keyed serving stores kept as committed Parquet versions in a shared folder.

A store is a small keyed table (province, hour or overview key). Each write
produces a new numbered version: the rows go to a fresh folder and become
visible only when a commit marker naming that folder is created, so a reader
sees either the old or the new version, never a partial write. A version
that is already committed is never written again, which makes replaying a
micro-batch (same version number) harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


COMMITS = "_commits"


class HadoopFiles:
    """Thin access to the Hadoop file system that holds a folder."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return self._fs.exists(self.path(*parts))

    def list_names(self, *parts: str) -> list[str]:
        folder = self.path(*parts)
        if not self._fs.exists(folder):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(folder)]

    def has_content(self, *parts: str) -> bool:
        path = self.path(*parts)
        return self._fs.exists(path) and self._fs.getFileStatus(path).getLen() > 0

    def write_text(self, text: str, *parts: str) -> bool:
        """Create a file with ``text`` at once; False if it already exists.

        The text is written under another name and then renamed, so a crash
        never leaves a file without its text under the final name.
        """
        target = self.path(*parts)
        if self.has_content(*parts):
            return False
        # An empty file of that name is a commit that never finished: fill it.
        empty = self._fs.exists(target)
        unfinished = target if empty else self.path(*parts[:-1], f"_{parts[-1]}-{uuid.uuid4().hex[:8]}")
        stream = self._fs.create(unfinished, empty)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return empty or bool(self._fs.rename(unfinished, target))

    def delete(self, *parts: str) -> None:
        self._fs.delete(self.path(*parts), True)

    def read_lines(self, *parts: str) -> list[str]:
        reader = self._jvm.java.io.BufferedReader(
            self._jvm.java.io.InputStreamReader(self._fs.open(self.path(*parts)), "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return lines
        finally:
            reader.close()

    def read_text(self, *parts: str) -> str:
        lines = self.read_lines(*parts)
        return lines[0] if lines else ""


class KeyedStore:
    """A keyed table with atomic, replay-safe versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key_columns: Sequence[str],
                 schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_columns = list(key_columns)
        self.schema = schema
        self._files = HadoopFiles(spark, self.path)
        # Versions this object wrote in this run, version -> folder; only
        # these may ever be removed by ``forget_before``.
        self._made: dict[int, str] = {}

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(int(n) for n in self._files.list_names(COMMITS)
                      if n.isdigit() and self._files.has_content(COMMITS, n))

    def latest_version(self, at_most: int | None = None) -> int | None:
        found = [v for v in self.versions() if at_most is None or v <= at_most]
        return found[-1] if found else None

    def is_committed(self, version: int) -> bool:
        return self._files.has_content(COMMITS, f"{version:020d}")

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a committed version (default: latest); empty before any write."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        folder = self._files.read_text(COMMITS, f"{version:020d}")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def read_all(self) -> DataFrame:
        """Rows of every committed version together, for append-only tables
        where each version holds one batch's rows."""
        folders = [f"{self.path}/{self._files.read_text(COMMITS, f'{v:020d}')}"
                   for v in self.versions()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, version: int, note: str | None = None, single_file: bool = True) -> bool:
        """Write ``rows`` as ``version`` unless that version is committed already.

        Stores are small and take one file; turn ``single_file`` off for tables
        that grow with the input. The finished rows are gathered for that file,
        so each partition of ``rows`` is still worked out by a task of its own.
        ``note`` is a short text kept in the commit marker with the version
        (read back with ``note``), for a scalar that belongs to it.
        """
        if self.is_committed(version):
            return False
        folder = f"v{version:020d}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*[f.name for f in self.schema.fields])
        # Not coalesce(1): one task would then run the aggregates of all partitions
        # and hold the memory of each until it ends.
        ((rows.repartition(1) if single_file else rows)
         .write.mode("error").parquet(f"{self.path}/{folder}"))
        marker = folder if note is None else f"{folder}\n{note}"
        committed = self._files.write_text(marker, COMMITS, f"{version:020d}")
        if committed:
            self._made[version] = folder
        return committed

    def forget_before(self, version: int) -> None:
        """Remove versions older than ``version`` that this object wrote in
        this run: the commit marker first, so no reader finds a marker
        without its rows. Versions from earlier runs are left alone, and so is
        the newest one, which idle batches may not have rewritten for long."""
        newest = self.latest_version()
        for old in sorted(v for v in self._made if v < version and v != newest):
            self._files.delete(COMMITS, f"{old:020d}")
            self._files.delete(self._made.pop(old))

    def note(self, version: int) -> str | None:
        """The note committed with ``version``, if any."""
        lines = self._files.read_lines(COMMITS, f"{version:020d}")
        return lines[1] if len(lines) > 1 else None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def merge(self, snapshot: DataFrame, version: int | None = None, prune: bool = True,
              base_version: int | None = None) -> int:
        """Upsert ``snapshot`` rows by key into a new version.

        With ``prune`` the snapshot is taken as complete: keys missing from
        it are deleted, so the store equals the snapshot (an empty snapshot
        empties it). Without ``prune``, prior rows of other keys stay.
        Writing the same snapshot again gives the same store.
        """
        version = self.next_version() if version is None else version
        if self.is_committed(version):
            return version
        if prune:
            rows = snapshot
        else:
            base = self.latest_version(version - 1) if base_version is None else base_version
            prior = (self.read(base) if base is not None
                     else self.spark.createDataFrame([], self.schema))
            # Both sides are small store snapshots; adaptive execution picks
            # a broadcast from their measured sizes.
            keys = snapshot.select(*self.key_columns)
            kept = prior.join(keys, self.key_columns, "left_anti")
            rows = snapshot.select(*[f.name for f in self.schema.fields]).unionByName(
                kept.select(*[f.name for f in self.schema.fields]))
        self.write(rows, version)
        return version

    def seed(self, rows: DataFrame) -> int:
        """Load a store's existing contents as its first version."""
        return self.merge(rows, version=0, prune=True)
