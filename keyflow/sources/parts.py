"""Tables in parts, of which a batch adds to or replaces some in one step.

A part is a group of rows that change together: the keys of one hash bucket, the calls of one
day. Its rows lie in folders of their own. A small file per version lists the folders of all
parts; a version is published by moving its file into place, so a reader sees all of a batch
or none of it, and a batch that is retried after a failure changes nothing.

``read`` and :func:`read_parts` return the current rows. Other readers can take the folders
from the newest file in ``_versions``, or a plain copy (``python -m keyflow copy``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PART = "part"


@dataclass(frozen=True)
class Version:
    """The folders of each part, by table name, as of batch ``batch_id``."""

    batch_id: int = -1
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, dict[str, list[str]]] = field(default_factory=dict)


@dataclass(frozen=True)
class Written:
    """Rows that are stored but belong to no version yet: their folder by part."""

    schema: StructType
    parts: dict[str, str]


class PartTables:
    """One or more tables below ``path`` that change together.

    Rows come with a string column ``part`` that names their part; it isn't stored with them.
    Folders that a later version no longer lists are removed two versions later, if this object
    made them: a stopped writer leaves at most its last ones behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._unlisted: list[str] = []
        self._published: list[str] = []

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []

    def version(self) -> Version:
        """The newest published version."""
        names = [n for n in self._names("_versions") if n.endswith(".json")]
        if not names:
            return Version()
        stream = self._files.open(self._path(f"_versions/{max(names)}"))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(**json.loads(text))

    def read(self, table: str, parts: Iterable[str] | None = None, version: Version | None = None) -> DataFrame | None:
        """The rows of ``table``, or of some of its parts; None before its first rows."""
        version = version or self.version()
        if table not in version.schemas:
            return None
        listed = version.parts.get(table, {})
        wanted = listed if parts is None else [p for p in parts if p in listed]
        return self._read(StructType.fromJson(version.schemas[table]), [folder for part in wanted for folder in listed[part]])

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame) -> Written:
        """Store rows that :meth:`publish` makes current later, so that other tables of the batch can be made from them."""
        folder = f"{table}-{uuid.uuid4().hex}"
        # Spark splits a part that is too large for a task and joins small ones.
        rows.hint("rebalance", PART).write.option("compression", "zstd").partitionBy(PART).parquet(f"{self.path}/{folder}")
        parts = {name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in self._names(folder) if name.startswith(f"{PART}=")}
        self._made.update(parts.values())
        return Written(StructType([f for f in rows.schema.fields if f.name != PART]), parts)

    def read_written(self, written: Written) -> DataFrame:
        return self._read(written.schema, written.parts.values())

    def publish(self, batch_id: int, replaced: dict[str, DataFrame | Written] | None = None,
                added: dict[str, DataFrame | Written] | None = None) -> bool:
        """Write the rows of a batch, if they aren't yet, and make them current; False if ``batch_id`` was published before.

        The parts that occur in ``replaced`` get these rows alone; those in ``added`` keep theirs, too.
        """
        before = self.version()
        if batch_id <= before.batch_id:
            return False
        schemas, parts = dict(before.schemas), {t: dict(p) for t, p in before.parts.items()}
        gone: list[str] = []
        for keep, tables in ((False, replaced or {}), (True, added or {})):
            for table, rows in tables.items():
                written = rows if isinstance(rows, Written) else self.write(table, rows)
                schemas[table] = written.schema.jsonValue()
                listed = parts.setdefault(table, {})
                for part, folder in written.parts.items():
                    old = listed.get(part, [])
                    gone += [] if keep else old
                    listed[part] = [*(old if keep else []), folder]
        self._write_version(Version(batch_id, schemas, parts))
        self._remove(gone)
        return True

    def _write_version(self, version: Version) -> None:
        name = f"_versions/{version.batch_id:020d}.json"
        draft = self._path(f"_versions/.{uuid.uuid4().hex}")
        out = self._files.create(draft)
        try:
            out.write(bytearray(json.dumps(vars(version)).encode()))
        finally:
            out.close()
        if not self._files.rename(draft, self._path(name)):
            raise OSError(f"could not publish {name} in {self.path}")
        self._published.append(name)
        if len(self._published) > 2:
            self._files.delete(self._path(self._published.pop(0)), False)

    def _remove(self, gone: list[str]) -> None:
        """Remove what the version before this one no longer listed; its readers have had a batch's time."""
        for folder in self._unlisted:
            self._files.delete(self._path(folder), True)
            self._made.discard(folder)
        self._unlisted = [folder for folder in gone if folder in self._made]


def read_parts(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The current rows of a table that a stream keeps below ``path``."""
    rows = PartTables(spark, path).read(table)
    if rows is None:
        raise ValueError(f"{path} has no table {table} yet")
    return rows
