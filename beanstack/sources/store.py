"""A Parquet warehouse store whose tables are replaced together, in one switch.

Layout below the store root::

    v=000001/dim_date/  v=000001/dim_customer/ ... v=000001/fact_sales/
    v=000001/_COMMITTED          (empty marker, created last)
    v=000002/...

Readers always use the highest version holding a ``_COMMITTED`` marker, so a
load that fails half way (or is killed with its executors) leaves the previous
version readable and unchanged, and a finished load replaces all tables at
once.  Creating one empty file is atomic on HDFS and on local file systems and
the marker is the only thing a reader looks at.  One writer per store at a time.

Tables made with :meth:`WarehouseStore.create_tables` are typed: their version also holds a
``_CREATED`` marker, and later writes must bring exactly their columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"
CREATED = "_CREATED"
PREFIX = "v="


class SchemaMismatch(ValueError):
    """Rows do not have the columns and types of the created table; nothing was written."""


def column_types(schema: StructType) -> list[tuple[str, str]]:
    """Column names and types in order, as SQL writes them."""
    return [(f.name, f.dataType.simpleString()) for f in schema]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _versions(spark: SparkSession, root: str, committed_only: bool) -> list[int]:
    fs, hroot = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(PREFIX)):
            continue
        try:
            number = int(name[len(PREFIX):])
        except ValueError:
            continue
        if committed_only:
            marker = _hadoop_path(spark, f"{root}/{name}/{MARKER}")[1]
            if not fs.exists(marker):
                continue
        out.append(number)
    return sorted(out)


class WarehouseStore:
    """Versioned Parquet tables below ``root`` (any Hadoop-supported path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: dict[str, list[tuple[str, str]] | None] = {}
        self._own: set[int] = set()

    def _dir(self, version: int) -> str:
        return f"{self.root}/{PREFIX}{version:06d}"

    def current_version(self) -> int | None:
        committed = _versions(self.spark, self.root, committed_only=True)
        return committed[-1] if committed else None

    def table_path(self, name: str, version: int | None = None) -> str:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed tables in {self.root}")
        return f"{self._dir(version)}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Scan one table of the current (or a given) version."""
        return self.spark.read.parquet(self.table_path(name, version))

    def has_table(self, name: str) -> bool:
        version = self.current_version()
        if version is None:
            return False
        fs, path = _hadoop_path(self.spark, self.table_path(name, version))
        return fs.exists(path)

    def version_has(self, name: str, version: int) -> bool:
        fs, path = _hadoop_path(self.spark, f"{self._dir(version)}/{name}")
        return fs.exists(path)

    def committed_versions(self) -> list[int]:
        return _versions(self.spark, self.root, committed_only=True)

    def create_tables(self, schemas: dict[str, StructType]) -> int:
        """Make typed, empty tables as one new version, and return its number.

        From then on every write to one of them must match its columns, their order and types.
        """
        version = self.begin()
        for name, schema in schemas.items():
            self.spark.createDataFrame([], schema).write.parquet(f"{version.path}/{name}")
            self._created[name] = column_types(schema)
        version.mark(CREATED)
        return version.commit()

    def created_types(self, name: str) -> list[tuple[str, str]] | None:
        """Columns and types with which ``name`` was last created; None for an untyped table."""
        if name not in self._created:
            self._created[name] = None
            for number in reversed(self.committed_versions()):
                fs, marker = _hadoop_path(self.spark, f"{self._dir(number)}/{CREATED}")
                if fs.exists(marker) and self.version_has(name, number):
                    self._created[name] = column_types(self.read(name, number).schema)
                    break
        return self._created[name]

    def open_tables(self) -> list[str]:
        """Open every table of the current version to SQL, as a session view of its own name.

        A view keeps reading the version it was opened on.  Views of the same names are replaced.
        """
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed tables in {self.root}")
        fs, folder = _hadoop_path(self.spark, self._dir(version))
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
        names = [n for n in names if not n.startswith("_")]
        for name in names:
            self.read(name, version).createOrReplaceTempView(name)
        return names

    def query(self, question: str, **values) -> DataFrame:
        """Answer an SQL question on the current tables; ``:name`` in it stands for a value."""
        self.open_tables()
        return self.spark.sql(question, args=values or None)

    def begin(self, number: int | None = None) -> "StoreVersion":
        """Start writing a new, invisible version (the next number unless given).

        Writing a version number again replaces whatever an earlier, unfinished
        attempt left there; committed versions must not be rewritten.
        """
        if number is None:
            existing = _versions(self.spark, self.root, committed_only=False)
            number = (existing[-1] if existing else 0) + 1
            self._own.add(number)
        return StoreVersion(self, number)

    def drop_older_versions(self) -> list[str]:
        """Delete the versions before the current one that this object wrote.

        Returns the folders of older versions that other runs wrote.  Those are never deleted
        here; whoever keeps the store has to remove them.
        """
        current, left = self.current_version(), []
        for number in _versions(self.spark, self.root, committed_only=False):
            if current is None or number >= current:
                continue
            if number in self._own:
                fs, folder = _hadoop_path(self.spark, self._dir(number))
                fs.delete(folder, True)
                self._own.discard(number)
            else:
                left.append(self._dir(number))
        return left

    def is_committed(self, number: int) -> bool:
        fs, marker = _hadoop_path(self.spark, f"{self._dir(number)}/{MARKER}")
        return fs.exists(marker)

    def read_all(self, name: str, schema=None) -> DataFrame:
        """Union of ``name`` over every committed version (append-only tables)."""
        paths = [f"{self._dir(v)}/{name}" for v in self.committed_versions()]
        fs = None
        kept = []
        for p in paths:
            fs, hp = _hadoop_path(self.spark, p)
            if fs.exists(hp):
                kept.append(p)
        if not kept:
            if schema is None:
                raise FileNotFoundError(f"no committed {name} in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*kept)


class StoreVersion:
    """A version being written; visible to readers only after :meth:`commit`."""

    def __init__(self, store: WarehouseStore, number: int):
        self.store = store
        self.number = number
        self.path = store._dir(number)
        self.row_counts: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> int:
        """Write one table and return its number of rows, counted while they are written.

        Raises :class:`SchemaMismatch` before writing when ``name`` was created with other types.
        """
        created = self.store.created_types(name)
        if created is not None and column_types(df.schema) != created:
            raise SchemaMismatch(f"{name} has columns {created}, not {column_types(df.schema)}")
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(f"{self.path}/{name}")
        self.row_counts[name] = written.get["rows"]
        return self.row_counts[name]

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.path}/{name}")

    def mark(self, marker: str) -> None:
        fs, path = _hadoop_path(self.store.spark, f"{self.path}/{marker}")
        fs.create(path, False).close()

    def commit(self) -> int:
        self.mark(MARKER)
        return self.number
