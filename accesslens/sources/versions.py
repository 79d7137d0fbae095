"""Tables by day, or by another column, whose contents change in one step.

Every write puts its rows into a new folder, ``<root>/<table>/run=<id>/day=<day>``,
and touches no older file. A small list under ``<root>/_versions`` then names the
folders that make up each day of each table. Publishing the next list is a single
rename: until it succeeds readers see the old contents of all tables, afterwards
the new ones. A write that fails leaves at most folders that no list names.

All writers of a table use this layout, whether they append, replace a day, load
in increments or stream. A load that may be repeated carries a marker; the list
remembers the last one of each loader, so a repeated load adds nothing.
Spark reads an empty partition value back as null; it is stored with a mark instead.
Old lists and folders stay, for queries that still read them; ``replaced_folders``
names those that may be removed.

A table can have an order. Its rows are then dealt out by day so that a day has as many
files as its size asks for, instead of one from every task, and sorted within them: a
query for some values of the leading columns skips most of a file.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Starts the stored form of partition values that are empty or start like this.
MARK = "~"


def folder_value(folder: str) -> str:
    """The partition value of a folder name such as ``day=20240510``."""
    return unquote(folder.split("=", 1)[1]).removeprefix(MARK)


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], by: dict[str, str] | None = None,
                 order: dict[str, list[str]] | None = None, looked_up: list[str] = ()):
        """``by`` names the partition column of tables that are not kept by ``day``, ``order``
        the columns that tables are sorted by. Columns in ``looked_up`` get Bloom filters."""
        self.spark = spark
        self.order, self.looked_up = order or {}, looked_up
        self.by = dict.fromkeys(schemas, "day") | (by or {})
        self.root = root.rstrip("/")
        self.schemas = schemas

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        files, path = self._files(), self._path(folder)
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def _latest(self) -> tuple[int, dict]:
        """Number and content of the newest list; 0 and an empty one before the first."""
        numbers = [int(n[:-5]) for n in self._names(f"{self.root}/_versions") if n.endswith(".json")]
        if not numbers:
            return 0, {"days": {}, "loads": {}}
        return max(numbers), self._list(max(numbers))

    def _list(self, number: int) -> dict:
        return json.loads(self.spark.read.text(f"{self.root}/_versions/{number}.json", wholetext=True).first()[0])

    def exists(self) -> bool:
        return self._latest()[0] > 0

    def number(self) -> int:
        """The number of the newest list, for ``based_on``."""
        return self._latest()[0]

    def require_new(self) -> None:
        """Refuses a location that already holds tables or anything else."""
        if self._names(self.root):
            raise ValueError(f"{self.root} is not empty")

    def loaded(self, loader: str):
        """The marker of the last load that ``loader`` published, or None."""
        return self._latest()[1]["loads"].get(loader)

    def write(self, table: str, rows: DataFrame, dealt: bool = False) -> dict[str, str]:
        """Stores ``rows`` in a new folder that no reader sees yet. Returns the
        folder of each day. ``dealt`` rows stay in their partitions."""
        run, part = f"run={uuid.uuid4().hex}", self.by[table]
        folder = f"{self.root}/{table}/{run}"
        key = F.col(part)
        marked = F.when((key == "") | key.startswith(MARK), F.concat(F.lit(MARK), key)).otherwise(key)
        rows = rows.select(*self.schemas[table].fieldNames()).withColumn(part, marked)
        if table in self.order:
            rows = (rows if dealt else rows.hint("rebalance", part)).sortWithinPartitions(part, *self.order[table])
        filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in self.looked_up if c in rows.columns}
        rows.write.options(**filters).partitionBy(part).parquet(folder)
        return {name: run for name in self._names(folder) if name.startswith(f"{part}=")}

    def publish(self, written: dict[str, dict[str, str]], replaced: list[str] | dict[str, list[str]] | None = (), load: tuple | None = None,
                based_on: int | None = None) -> None:
        """Adds what ``write`` returned, by table, after emptying the days
        ``replaced`` in these tables; None empties all days, and a dict has the names of
        day folders by table. ``load`` is a loader
        and its marker. Fails if another writer published meanwhile; with ``based_on``
        also if one did since the list of that number."""
        number, state = self._latest()
        if based_on not in (None, number):
            raise RuntimeError(f"{self.root} has changed since list {based_on}")
        for table, folders in written.items():
            days = state["days"].setdefault(table, {})
            if isinstance(replaced, dict):
                emptied = replaced.get(table, [])
            else:
                emptied = list(days) if replaced is None else [f"day={d}" for d in replaced]
            for day in emptied:
                days.pop(day, None)
            for day, run in folders.items():
                days.setdefault(day, []).append(run)
        if load:
            state["loads"][load[0]] = load[1]
        draft = self._path(f"{self.root}/_versions/.{uuid.uuid4().hex}")
        out = self._files().create(draft)
        out.write(bytearray(json.dumps(state), "utf-8"))
        out.close()
        jvm = self.spark._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files().getUri(), self.spark._jsc.hadoopConfiguration())
        keep_existing = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context.rename(draft, self._path(f"{self.root}/_versions/{number + 1}.json"), keep_existing)

    def read(self, table: str, day: str | None = None) -> DataFrame:
        """The table as last published, or one day of it; only that day's files are listed."""
        days = self._latest()[1]["days"].get(table, {})
        return self._read(table, {d: runs for d, runs in days.items() if day is None or d == f"day={day}"})

    def folders(self, table: str) -> dict[str, list[str]]:
        """Every day's folder name with the runs that hold its rows."""
        return self._latest()[1]["days"].get(table, {})

    def read_folders(self, table: str, folders: dict[str, list[str] | str]) -> DataFrame:
        """The rows of some day folders, published or as ``write`` returned them."""
        return self._read(table, {day: [runs] if isinstance(runs, str) else runs for day, runs in folders.items()})

    def _read(self, table: str, days: dict[str, list[str]]) -> DataFrame:
        schema, folder = self.schemas[table], f"{self.root}/{table}"
        paths = [f"{folder}/{run}/{d}" for d, runs in days.items() for run in runs]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows, part = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths), self.by[table]
        if any(day.startswith(f"{part}={MARK}") for day in days):
            rows = rows.withColumn(part, F.when(F.col(part).startswith(MARK), F.substring(part, len(MARK) + 1, 1 << 30)).otherwise(F.col(part)))
        return rows.select(*schema.fieldNames())

    def changed_days(self, table: str, since: int) -> list[str]:
        """Days whose rows differ between the list numbered ``since``, 0 for none, and the newest.
        Merging files counts as a change."""
        number, state = self._latest()
        old = self._list(since)["days"].get(table, {}) if since else {}
        new = state["days"].get(table, {})
        return sorted(folder_value(day) for day in old.keys() | new.keys() if old.get(day) != new.get(day))

    def replaced_folders(self, keep: int = 1) -> list[str]:
        """Folders that none of the ``keep`` newest lists names: earlier contents and what failed
        writes left. They may be removed once no reader of an older list and no writer is at work."""
        number = self.number()
        named = {f"{table}/{run}/{day}" for n in range(max(1, number - keep + 1), number + 1)
                 for table, days in self._list(n)["days"].items() for day, runs in days.items() for run in runs}
        return sorted(f"{self.root}/{path}" for table in self.schemas for run in self._names(f"{self.root}/{table}")
                      for day in self._names(f"{self.root}/{table}/{run}") if "=" in day and (path := f"{table}/{run}/{day}") not in named)

    def compact(self, table: str, file_bytes: int = 256 << 20) -> list[str]:
        """Merges the files of every day that has more than one for each full
        ``file_bytes``. Contents stay the same, and readers see a day's old or new
        files. Returns the folder names of the merged days."""
        number, state = self._latest()
        days = state["days"].get(table, {})
        wanted = {}
        for day, runs in days.items():
            found = [s for run in runs for s in self._files().listStatus(self._path(f"{self.root}/{table}/{run}/{day}"))]
            sizes = [s.getLen() for s in found if s.getPath().getName().endswith(".parquet")]
            pieces = max(1, sum(sizes) // file_bytes)
            if len(sizes) > pieces:
                wanted[day] = pieces
        if wanted:
            rows = self._read(table, {day: days[day] for day in wanted})
            large, part = [x for day, n in wanted.items() if n > 1 for x in (folder_value(day), n)], self.by[table]
            pieces = F.coalesce(F.create_map(*map(F.lit, large))[F.col(part)], F.lit(1)) if large else F.lit(1)
            merged = rows.repartition(part, F.pmod(F.xxhash64(*rows.columns), pieces))
            self.publish({table: self.write(table, merged, dealt=True)}, {table: list(wanted)}, based_on=number)
        return sorted(wanted)
