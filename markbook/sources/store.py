"""Stored tables that last from run to run and change all at once.

A store is a folder with data folders, which are never changed once written, and
numbered commit files.  The newest commit lists, for each table, its columns and the
folders of its months.  A change writes new data first and its commit file last, so
readers see all of a change or nothing, over any number of tables.  A month goes by
leaving it out of the list, and an earlier state comes back by committing its list
again.  Commit files are small: their size follows the number of months, not of rows.

Old data folders stay, so earlier commits remain readable; how long they are kept is
up to the retention rules of the storage.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.sources.tables import COMPRESSION

MONTH = "_month"
UNDATED = "0000-00"
# Months that one task writes side by side.
OPEN_MONTHS = 60


@contextmanager
def _open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let a task keep so many files open at once while it writes; with more, or 0, it sorts its rows by file first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class ChangeConflict(RuntimeError):
    """Another run has committed to the store since this change began."""


class VersionGone(LookupError):
    """The commit asked for, or its data, is no longer kept."""


def month_name(day: dt.date) -> str:
    return f"{day:%Y-%m}"


class _Files:
    """The few file operations that a commit needs, on any storage Hadoop can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self.folder = folder
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.folder}/{name}" if name else self.folder)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str) -> list[str]:
        return [status.getPath().getName() for status in self._fs.listStatus(self._path(name))] if self.exists(name) else []

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> bool:
        """Write a file in one step; False if the name is taken."""
        draft = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Unlike a plain rename, this one never replaces a file.
        no_options = self._jvm.java.lang.reflect.Array.newInstance(self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0)
        source, target = (self._fs.makeQualified(self._path(path)) for path in (draft, name))
        try:
            self._hadoop.FileContext.getFileContext(self._fs.getUri()).rename(source, target, no_options)
        except Py4JJavaError as exc:
            self._fs.delete(source, False)
            if "FileAlreadyExistsException" not in exc.java_exception.getClass().getName():
                raise
            return False
        return True


class TableStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._files = _Files(spark, self.folder)

    def versions(self) -> list[int]:
        """Numbers of all commits, oldest first."""
        return sorted(int(name.removesuffix(".json")) for name in self._files.names("commits") if name.endswith(".json"))

    def commit_record(self, version: int) -> dict:
        """What a commit holds: ``tables``, ``at`` and the ``note`` of the run that made it."""
        if not self._files.exists(f"commits/{version:08d}.json"):
            raise VersionGone(f"{self.folder} keeps no version {version}")
        return json.loads(self._files.read(f"commits/{version:08d}.json"))

    def change(self) -> Change:
        """Start a change from the newest commit."""
        version = max(self.versions(), default=0)
        return Change(self, version, self.commit_record(version)["tables"] if version else {})

    def read(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        return self.change().read(name, months)

    def holds(self, name: str) -> bool:
        return name in self.change().tables

    def restore(self, version: int, names: Sequence[str], note: dict | None = None) -> int:
        """Make the named tables what they were at ``version``, all of them or none.

        Refused, without any change, if that state is no longer kept.
        """
        tables = self.commit_record(version)["tables"]
        for name in names:
            for path in (path for part in tables[name]["months"].values() for path in part["paths"]):
                if not self._files.exists(path):
                    raise VersionGone(f"{name} of version {version} lacks {path}")
        change = self.change()
        if all(change.tables.get(name) == tables[name] for name in names):
            return change.version
        change.tables |= {name: tables[name] for name in names}
        return change.commit(note)


class Change:
    """Tables as a run is about to leave them; nothing is visible to others before ``commit``."""

    def __init__(self, store: TableStore, version: int, tables: dict):
        self.store, self.version, self.tables = store, version, tables
        self.before = copy.deepcopy(tables)

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(self.tables[name]["schema"])

    def months(self, name: str) -> list[str]:
        return sorted(self.tables[name]["months"])

    def rows(self, name: str) -> int:
        """Number of stored rows, without reading any."""
        return sum(part["rows"] for part in self.tables[name]["months"].values())

    def read(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        """A stored table, or only the given months of it."""
        return self._scan(self.tables[name], months)

    def read_before(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        """The table as it was when the change began."""
        return self._scan(self.before[name], months)

    def touched(self, name: str) -> list[str]:
        """Months whose stored files this change replaces, adds or leaves out."""
        old, new = (tables.get(name, {"months": {}})["months"] for tables in (self.before, self.tables))
        return sorted(month for month in old.keys() | new.keys() if old.get(month) != new.get(month))

    def replace(self, name: str, rows: DataFrame, date_column: str | None = None, in_place: bool = False) -> None:
        """Store ``rows`` as the whole table, by months of ``date_column`` if one is given.

        Large tables whose rows are spread evenly over tasks can be written ``in_place``: each
        task writes its own file for every month it holds, and no row is shuffled.
        """
        self.tables[name] = {"schema": rows.schema.jsonValue(), "date_column": date_column, "months": self._write(rows, date_column, in_place)}

    def replace_months(self, name: str, rows: DataFrame, months: Sequence[str]) -> None:
        """Put ``rows`` in place of the given months; a month without new rows is dropped."""
        table = self.tables[name]
        written = self._write(rows, table["date_column"])
        if strange := written.keys() & (table["months"].keys() - set(months)):
            raise ValueError(f"rows of {sorted(strange)} would replace months that were not named")
        table["months"] = {month: part for month, part in table["months"].items() if month not in months} | written

    def append(self, name: str, rows: DataFrame, date_column: str | None = None) -> DataFrame:
        """Add rows to a table, which is created if it does not exist, and return them as stored.

        Files stored before stay as they are.
        """
        if name not in self.tables:
            self.replace(name, rows, date_column)
            return self.read(name)
        table = self.tables[name]
        written = self._write(rows.select(*self.schema(name).names), table["date_column"])
        for month, part in written.items():
            old = table["months"].get(month, {"paths": [], "rows": 0})
            table["months"][month] = {"paths": old["paths"] + part["paths"], "rows": old["rows"] + part["rows"]}
        return self._scan(table | {"months": written}, None)

    def compact(self, name: str, reduce: Callable[[DataFrame], DataFrame], compacted: int | None) -> int:
        """Store ``reduce`` of a table once it has more than doubled since it had ``compacted`` rows.

        Returns its rows when it was last reduced; a table without such a number counts as just reduced.
        """
        if compacted is None:
            return self.rows(name)
        if self.rows(name) <= 2 * compacted:
            return compacted
        self.replace(name, reduce(self.read(name)), self.tables[name]["date_column"])
        return self.rows(name)

    def share(self, name: str, source: str) -> None:
        """Let ``name`` show what ``source`` holds now, without copying any data."""
        self.tables[name] = copy.deepcopy(self.tables[source])

    def commit(self, note: dict | None = None) -> int:
        """Make the change visible, with a note of the run, and return its number."""
        record = {"at": dt.datetime.now(dt.timezone.utc).isoformat(), "note": note or {}, "tables": self.tables}
        if not self.store._files.write_new(f"commits/{self.version + 1:08d}.json", json.dumps(record)):
            raise ChangeConflict(f"{self.store.folder} has a newer version than {self.version}")
        self.version += 1
        self.before = copy.deepcopy(self.tables)
        return self.version

    def _scan(self, table: dict, months: Iterable[str] | None) -> DataFrame:
        schema, wanted = T.StructType.fromJson(table["schema"]), None if months is None else set(months)
        paths = [f"{self.store.folder}/{path}" for month, part in table["months"].items() if wanted is None or month in wanted for path in part["paths"]]
        return self.store.spark.read.schema(schema).parquet(*paths) if paths else self.store.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, date_column: str | None, in_place: bool = False) -> dict[str, dict]:
        """Write rows to a new folder, one subfolder per month, and count them.

        Spark balances the files by size, unless they are written ``in_place``: small months
        are written together by one task, and a large month by several.
        """
        path = f"data/{uuid.uuid4().hex}"
        month = F.coalesce(F.date_format(date_column, "yyyy-MM"), F.lit(UNDATED)) if date_column else F.lit(UNDATED)
        dated = rows.withColumn(MONTH, month)
        with _open_files(self.store.spark, OPEN_MONTHS if in_place else 0):
            (dated if in_place else dated.hint("rebalance", MONTH)).write.partitionBy(MONTH).parquet(f"{self.store.folder}/{path}", compression=COMPRESSION)
        counted = self.store.spark.read.schema(f"{MONTH} string").parquet(f"{self.store.folder}/{path}").groupBy(MONTH).count().collect()
        return {row[MONTH]: {"paths": [f"{path}/{MONTH}={row[MONTH]}"], "rows": row["count"]} for row in counted}
