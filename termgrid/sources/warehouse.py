"""A folder of Parquet tables with atomic, manifest-based commits.

A folder may hold plain tables (``<table>.parquet``) and tables written by jobs. A job writes new
Parquet folders, called *parts*, under ``<table>/``, then commits a small manifest under
``_published/`` listing each table's current parts. Readers only use the latest manifest, so they
never see uncommitted files from running or failed jobs. Nothing is overwritten or deleted.

A warehouse may be layered on a *base*, its job's input folder. Tables it has not replaced inherit
the base's rows without copying them. The base's model tables must not change.
"""

from __future__ import annotations

import bisect
import copy
import json
import logging
import time
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrid.operators.partitioning import join_lookup, union_all, with_sequential_ids
from termgrid.runtime import Materializer, materialize, new_temp_path
from termgrid.schema import TABLES, columns_of, id_of
from termgrid.sources import filesystem

# Tables read by version are partitioned into this many buckets and sorted by version within each
# file. Partitioning directly by version would create a small file for every upload.
VERSION_BUCKETS = 8

# Number of same-size parts compacted into one, which keeps a table's part count logarithmic.
PARTS_PER_MERGE = 16

_log = logging.getLogger(__name__)


@dataclass
class _Table:
    # Maps each part's path to the number of loads it contains, oldest first.
    parts: dict[str, int] = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
    replaces_base: bool = False
    by_version: bool = False
    # Low-cardinality SQL expression used to partition the rows within each part.
    bucket_by: str | None = None
    upsert_key: list[str] = field(default_factory=list)


@dataclass
class _Manifest:
    base: str | None = None
    tables: dict[str, _Table] = field(default_factory=dict)
    # High-water mark per ID column: (load number, maximum ID in use before that load).
    id_marks: dict[str, tuple[int, int]] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> _Manifest:
        content = json.loads(text)
        tables = {
            name: _Table(**table) for name, table in content.pop("tables").items()
        }
        return cls(tables=tables, **content)


class Warehouse:
    """A snapshot of a folder's tables, taken when opened and updated only by its own loads."""

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, str(folder))
        self._number = self._latest_number()
        self._manifest = _Manifest()
        if self._number:
            manifest_json = filesystem.read_text(
                spark, self._manifest_path(self._number)
            )
            self._manifest = _Manifest.parse(manifest_json)
        if (
            base is not None
            and (base := filesystem.qualify_path(spark, str(base))) != self.folder
        ):
            if not filesystem.exists(spark, base):
                raise FileNotFoundError(f"There is no folder {base}.")
            self._manifest.base = base
        self._base = (
            Warehouse(spark, self._manifest.base) if self._manifest.base else None
        )
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def for_output(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> Warehouse:
        """Open an output warehouse in ``out_dir`` or a temp folder, with ``data_dir`` as base."""
        return cls(spark, out_dir or new_temp_path(spark, "output"), base=data_dir)

    def has(self, table: str) -> bool:
        """Return whether the table exists in this warehouse or its base."""
        return bool(self._paths(table))

    def has_written(self, table: str) -> bool:
        """Return whether a job has committed to the table in this warehouse, ignoring the base."""
        return table in self._manifest.tables

    def read(self, table: str) -> DataFrame:
        """Read a table, selecting only its declared columns if it has any."""
        if table not in self._opened:
            df = self.read_with_origin(table)
            self._opened[table] = (
                df.selectExpr(*columns_of(table)) if table in TABLES else df
            )
        return self._opened[table]

    def read_or_empty(self, table: str) -> DataFrame:
        """Read a model table, or return an empty DataFrame if it does not exist yet."""
        if self.has(table):
            return self.read(table)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in columns_of(table).items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def read_with_origin(self, table: str) -> DataFrame:
        """Read a table, including the lineage columns added by loads."""
        return _drop_superseded_rows(self._scan(table, self._existing_paths(table)))

    def read_written(self, table: str, fallback_schema: str = "") -> DataFrame:
        """Like ``read_with_origin``, but read only rows committed to this warehouse.

        ``fallback_schema`` is the schema of the empty result if nothing has been committed yet.
        """
        if fallback_schema and not self.has_written(table):
            return self.spark.createDataFrame([], fallback_schema).limit(0)
        return _drop_superseded_rows(self._scan(table, self._own_paths(table)))

    def read_version(self, table: str, *version_ids: int) -> DataFrame:
        """Read the given versions, pruning this warehouse's buckets that cannot contain them.

        Rows without a ``version_id``, such as those of a plain link table, are always included.
        """
        paths = self._existing_paths(table)
        if self._entry(table).by_version:
            buckets = {version_id % VERSION_BUCKETS for version_id in version_ids}
            inherited_paths = paths[: len(paths) - len(self._own_paths(table))]
            paths = inherited_paths + self._own_buckets(table, buckets)
        df = self._scan(table, paths)
        if "version_id" in df.columns:
            df = df.filter(
                F.col("version_id").isin(*version_ids) | F.isnull("version_id")
            )
        return _drop_superseded_rows(df)

    def read_near(self, table: str, df: DataFrame) -> DataFrame:
        """Read this warehouse's committed rows from the buckets ``df`` would be written to."""
        buckets = (
            df.selectExpr(self._entry(table).bucket_by)
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        return _drop_superseded_rows(
            self._scan(table, self._own_buckets(table, buckets))
        )

    def feed_of(self, table: str) -> str:
        """Return the source path of an input table: its plain Parquet file or folder."""
        return self._existing_paths(table)[0]

    def last_stream_batch(self, stream_name: str) -> int:
        """Return the stream's last committed micro-batch ID, or -1 if there is none."""
        return self._manifest.stream_batches.get(stream_name, -1)

    def begin(self) -> Load:
        """Begin a transaction. Only one writer per folder is supported at a time."""
        return Load(self)

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        entry = self._entry(table)
        columns = (columns_of(table) if table in TABLES else {}) | entry.columns
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        reader = self.spark.read.schema(schema)
        # Plain tables may need partition discovery, whereas a part's bucket is not a table column.
        plain_paths = [path for path in paths if path.endswith(".parquet")]
        scans = [reader.parquet(path).selectExpr(*columns) for path in plain_paths]
        if (part_paths := paths[len(plain_paths) :]) or not plain_paths:
            scans.append(reader.parquet(*part_paths, recursiveFileLookup=True))
        df = union_all(scans)
        if not entry.upsert_key or len(paths) == 1:
            return df
        recency_rank = F.row_number().over(
            Window.partitionBy(*entry.upsert_key).orderBy(F.desc("_load"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _entry(self, table: str) -> _Table:
        if self.has_written(table):
            return self._manifest.tables[table]
        return self._base._entry(table) if self._base else _Table()

    def _existing_paths(self, table: str) -> list[str]:
        paths = self._paths(table)
        if not paths:
            raise FileNotFoundError(f"There is no table {table} in {self.folder}.")
        return paths

    def _paths(self, table: str) -> list[str]:
        own_paths = self._own_paths(table)
        if own_paths and self._entry(table).replaces_base:
            return own_paths
        plain_path = f"{self.folder}/{table}.parquet"
        if filesystem.exists(self.spark, plain_path):
            return [plain_path, *own_paths]
        return [*self._base._paths(table), *own_paths] if self._base else own_paths

    def _own_paths(self, table: str) -> list[str]:
        parts = self._entry(table).parts if self.has_written(table) else ()
        return [f"{self.folder}/{part}" for part in parts]

    def _own_buckets(self, table: str, buckets: Collection[int]) -> list[str]:
        folders = (
            f"{path}/bucket={n}"
            for path in self._own_paths(table)
            for n in sorted(buckets)
        )
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def _loads_so_far(self) -> int:
        return self._number + (self._base._loads_so_far() if self._base else 0)

    def _manifest_path(self, load_number: int) -> str:
        return f"{self.folder}/_published/{load_number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest manifest number by exponential search; the numbering has no gaps."""

        def is_missing(load_number: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(load_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


class Load:
    """A warehouse transaction whose changes are invisible to readers until committed.

    As a context manager, a load commits when the block exits without an exception. An uncommitted
    load needs no rollback. Every write method returns the rows as written, and different tables
    may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._number = warehouse._number + 1
        self._manifest = copy.deepcopy(warehouse._manifest)
        self._numbered_tables: set[str] = set()

    def __enter__(self) -> Load:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.publish()

    def append(
        self,
        table: str,
        df: DataFrame,
        by_version: bool = False,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Append rows to a table.

        ``by_version`` partitions them for ``Warehouse.read_version``. ``bucket_by`` partitions them
        for ``Warehouse.read_near`` and must be the same for every append to the table.
        """
        default_entry = _Table(columns=dict(self.warehouse._entry(table).columns))
        entry = self._manifest.tables.setdefault(table, default_entry)
        entry.by_version = by_version and (entry.by_version or not entry.parts)
        entry.bucket_by = (
            f"pmod(version_id, {VERSION_BUCKETS})" if by_version else bucket_by
        )
        output_df = self._stamped(df) if "_supersedes" in entry.columns else df
        part = self._write_part(table, output_df, entry.bucket_by)
        entry.parts[part] = 1
        entry.columns.update(output_df.dtypes)
        reader = self.warehouse.spark.read.schema(df.schema)
        return reader.parquet(
            f"{self.warehouse.folder}/{part}", recursiveFileLookup=True
        )

    def replace(self, table: str, df: DataFrame, by_version: bool = False) -> DataFrame:
        """Replace the entire contents of a table with ``df``."""
        self._manifest.tables[table] = _Table(replaces_base=True)
        return self.append(table, df, by_version)

    def replace_versions(
        self, table: str, df: DataFrame, versions: DataFrame
    ) -> DataFrame:
        """Replace the rows for ``versions`` with ``df`` without rewriting existing files."""
        tombstones = versions.selectExpr("version_id", "true AS _supersedes")
        written_df = self.append(
            table, self._stamped(union_all([df, tombstones])), by_version=True
        )
        return written_df.filter("_supersedes IS NULL").select(df.columns)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Upsert rows into a table, superseding existing rows with the same key."""
        written_df = self.append(table, self._stamped(df), bucket_by=bucket_by)
        self._manifest.tables[table].upsert_key = list(key)
        return written_df.drop("_load")

    def create(self, table: str, df: DataFrame, by_version: bool = False) -> DataFrame:
        """Insert rows into a model table with newly assigned IDs."""
        return self.append(table, self.with_new_ids(table, df), by_version)

    def with_new_ids(
        self, table: str, df: DataFrame, keep: Materializer = materialize
    ) -> DataFrame:
        """Assign sequential IDs above the current maximum. Allowed once per table in each load."""
        if table in self._numbered_tables:
            raise ValueError(f"This load has already given out ids of {table}.")
        self._numbered_tables.add(table)
        self.look_up_ids(table)
        _, max_id = self._manifest.id_marks[id_of(table)]
        return with_sequential_ids(df, id_of(table), max_id + 1, keep)

    def look_up_ids(self, *tables: str) -> None:
        """Refresh the tables' ID high-water marks in one Spark job instead of one per table."""
        high_water_marks = self._manifest.id_marks
        stale_tables = [
            table
            for table in tables
            if high_water_marks.get(id_of(table), (0, 0))[0] != self._number
        ]
        max_ids = {}
        if id_dfs := [df for table in stale_tables for df in self._ids_in_use(table)]:
            ids = union_all(id_dfs)
            max_ids = (
                ids.selectExpr(*(f"max({c}) AS {c}" for c in ids.columns))
                .first()
                .asDict()
            )
        for id_col in map(id_of, stale_tables):
            _, previous_max = high_water_marks.get(id_col, (0, 0))
            high_water_marks[id_col] = self._number, max(
                previous_max, max_ids.get(id_col) or 0
            )

    def note_stream_batch(self, stream_name: str, batch_id: int) -> None:
        """Record the micro-batch ID in this load so that replays can be skipped."""
        self._manifest.stream_batches[stream_name] = batch_id

    def publish(self) -> None:
        """Commit all changes. Raises ``FileExistsError`` if another writer committed first."""
        for table in self._manifest.tables:
            self._merge_small_parts(table)
        warehouse = self.warehouse
        manifest_json = json.dumps(asdict(self._manifest), indent=1)
        filesystem.create_text_file(
            warehouse.spark, warehouse._manifest_path(self._number), manifest_json
        )
        warehouse._number, warehouse._manifest = self._number, self._manifest
        warehouse._opened.clear()
        _log.info("Published load %d of %s", self._number, warehouse.folder)

    def _merge_small_parts(self, table: str) -> None:
        """Compact small parts so readers do not have to scan one folder per micro-batch."""
        entry = self._manifest.tables[table]
        while len(entry.parts) >= PARTS_PER_MERGE:
            recent_parts = list(entry.parts)[-PARTS_PER_MERGE:]
            if entry.parts[recent_parts[0]] > entry.parts[recent_parts[-1]]:
                break
            df = self.warehouse._scan(
                table, [f"{self.warehouse.folder}/{p}" for p in recent_parts]
            )
            compacted_part = self._write_part(
                table, df.hint("rebalance"), entry.bucket_by
            )
            entry.parts[compacted_part] = sum(
                entry.parts.pop(part) for part in recent_parts
            )

    def _write_part(self, table: str, df: DataFrame, bucket_by: str | None) -> str:
        part = f"{_part_prefix(table, self._number)}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if bucket_by:
            sort_cols = (
                ["bucket", "version_id"] if "version_id" in df.columns else ["bucket"]
            )
            df = df.selectExpr("*", f"{bucket_by} AS bucket")
            writer = df.sortWithinPartitions(*sort_cols).write.partitionBy("bucket")
        start_time = time.monotonic()
        writer.parquet(f"{self.warehouse.folder}/{part}")
        _log.info("Wrote %s in %.1f s", part, time.monotonic() - start_time)
        return part

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_load", F.lit(self.warehouse._loads_so_far()).cast("bigint")
        )

    def _ids_in_use(self, table: str) -> list[DataFrame]:
        """Return the IDs to scan for the maximum: those added since the high-water mark, or all.

        Orphaned foreign keys count too; otherwise a new row could reuse a deleted row's ID and be
        linked to its classes.
        """
        warehouse, id_col = self.warehouse, id_of(table)
        if id_col in self._manifest.id_marks and warehouse.has_written(table):
            start_prefix = f"{warehouse.folder}/{_part_prefix(table, self._manifest.id_marks[id_col][0])}"
            recent_paths = [
                path for path in warehouse._own_paths(table) if path > start_prefix
            ]
            return [warehouse._scan(table, recent_paths).select(id_col)]
        tables_with_id = [
            name
            for name in TABLES
            if id_col in columns_of(name) and warehouse.has(name)
        ]
        return [warehouse.read(name).select(id_col) for name in tables_with_id]


def _drop_superseded_rows(df: DataFrame) -> DataFrame:
    """Drop tombstones and rows written before their version was last replaced."""
    if "_supersedes" not in df.columns:
        return df.drop("_load")
    tombstones = (
        df.filter("_supersedes")
        .groupBy("version_id")
        .agg(F.max("_load").alias("_replaced"))
    )
    return (
        join_lookup(df.filter("_supersedes IS NULL"), tombstones, "version_id", "left")
        .filter("_replaced IS NULL OR _load >= _replaced")
        .select(df.drop("_load", "_supersedes").columns)
    )


def _part_prefix(table: str, load_number: int) -> str:
    return f"{table}/{load_number:010d}"
