"""Durable output tables: standard Spark writes, published atomically by a small commit file.

A commit writes to ``_staging``, records ``_commits/<n>.json``, and only then moves its directories
into their tables. Replaced data is kept under ``_retired``. If the job fails during the moves, the
next reader or writer completes them. A table directory therefore never exposes a failed or replaced
write, and any tool can read it in batch or as a stream.

Upserts are merge-on-read: they write only changed rows, which the table's ``merge`` combines.
The directory of such a table is its change log. Compacted writes are stored under ``_folded``.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import count
from posixpath import dirname
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from tallyrail.operators.frames import collect_distinct_if_small, is_among, union_all
from tallyrail.sources.files import Folder, RunScopedFolder
from tallyrail.sources.layout import WRITE, SumByKey, Table
from tallyrail.sources.tables import create_empty_df

# Compact this many writes of the same level (``age``) into one, so n upserts leave O(log n) parts.
FOLD_SIZE = 8

# Sums bounded below this value cannot overflow a 64-bit integer.
MAX_SAFE_SUM = 9e18


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the warehouse first. None of this commit's writes were published."""


@dataclass
class _CommitRecord:
    """The contents of a commit file. Only merge tables list their ``parts``, so it stays small."""

    number: int = 0
    staging: str = ""
    first_write: int = 1
    last_write: int = 0
    replaced: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    parts: dict[str, list[dict[str, float]]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """Tables under one root directory. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._known_commits = 0

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table as of the latest commit; see ``Snapshot.read``."""
        return Snapshot(self, self._latest()).read(table, keys)

    def notes(self) -> dict[str, Any]:
        """Return the metadata that jobs have committed along with their tables."""
        return self._latest().notes

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Publish all writes in the block atomically, or none of them if it raises."""
        previous = self._latest()
        staging = RunScopedFolder(self.spark, self.folder.resolve("_staging"), "commit")
        record = _CommitRecord(
            number=previous.number + 1,
            staging=staging.root.removeprefix(f"{self.folder.root}/"),
            first_write=previous.last_write + 1,
            last_write=previous.last_write,
            parts=previous.parts,
            notes=previous.notes,
        )
        staging.make()
        yield Commit(self, record)
        try:
            self.folder.create_text(
                _get_commit_path(record.number), json.dumps(asdict(record))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(str(error)) from error
        self._move_into_place(record)
        staging.remove("")

    def _move_into_place(self, record: _CommitRecord) -> None:
        """Apply a commit's moves. Unique write names make this idempotent and concurrency-safe."""
        for pattern in record.replaced:
            for path in self.folder.glob(pattern):
                if int(path.rpartition("=")[2]) < record.first_write:
                    self.folder.move(path, f"_retired/{path}")
        for path in record.added:
            self.folder.move(f"{record.staging}/{path}", path)

    def _latest(self) -> _CommitRecord:
        """Find the latest commit by exponential search, since commit numbers have no gaps."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_get_commit_path(number))

        latest, step = self._known_commits, 1
        while not is_missing(latest + step):
            step *= 2
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        if latest == 0:
            return _CommitRecord()
        record = _CommitRecord(
            **json.loads(self.folder.read_text(_get_commit_path(latest)))
        )
        if latest > self._known_commits and self.folder.exists(record.staging):
            self._move_into_place(record)
        self._known_commits = latest
        return record


class Snapshot:
    """A view of the tables as of one commit."""

    def __init__(self, warehouse: Warehouse, record: _CommitRecord):
        self._spark = warehouse.spark
        self._folder = warehouse.folder
        self._record = record

    def read(
        self, table: Table, keys: DataFrame | None = None, since: int = 0
    ) -> DataFrame:
        """Read a table, or only its writes numbered ``since`` or later. The result may be empty.

        If ``keys``, a DataFrame with the table's clustering key, is given, rows for other keys may
        be omitted: other buckets are pruned, and a small key set is pushed down to the scan.
        """
        predicate = col(WRITE).between(since, self._record.last_write)
        buckets = ["*"]
        if keys is not None and table.clustering:
            key = table.clustering.key
            bucket = table.clustering.bucket
            if (
                key_rows := collect_distinct_if_small(keys.selectExpr(bucket, key))
            ) is not None:
                predicate &= is_among(key, (row[key] for row in key_rows))
            else:
                key_rows = collect_distinct_if_small(keys.selectExpr(bucket))
            buckets = (
                buckets
                if key_rows is None
                else sorted({row[0] for row in key_rows} - {None})
            )
        write_ids = (
            [part["write"] for part in self._parts(table)] if table.merge else ["*"]
        )
        return self._scan(table, self._homes(table), write_ids, buckets, predicate)

    def _parts(self, table: Table) -> list[dict[str, float]]:
        return self._record.parts.setdefault(table.name, [])

    def _homes(self, table: Table) -> list[str]:
        return [table.name, f"_folded/{table.name}"] if table.merge else [table.name]

    def _scan(
        self,
        table: Table,
        roots: list[str],
        write_ids: list,
        buckets: Sequence = "*",
        predicate="true",
    ) -> DataFrame:
        pattern = table.pattern(
            _build_brace_glob(write_ids), _build_brace_glob(buckets)
        )
        is_full_scan = [*write_ids, *buckets] == ["*", "*"]
        schema = f"{table.schema}, {WRITE} bigint" + ", bucket bigint" * bool(
            table.clustering
        )
        scans = []
        for root in filter(self._folder.exists, roots if write_ids and buckets else []):
            if paths := (
                [root] if is_full_scan else self._folder.glob(f"{root}/{pattern}")
            ):
                base_path, *full_paths = map(self._folder.resolve, [root, *paths])
                reader = self._spark.read.options(basePath=base_path, **table.options)
                scans.append(reader.load(full_paths, table.format, schema))
        if not scans:
            return create_empty_df(self._spark, table.schema)
        df = union_all(scans).filter(predicate).drop("bucket")
        df = table.merge(df) if table.merge and len(write_ids) > 1 else df
        return table.conform(df)


class Commit(Snapshot):
    """The staged writes of one commit. DataFrames they return are valid until the commit ends.

    For a table with a ``merge``, the input to each write must already be merged.
    Different tables can be written concurrently.
    """

    _numbering = Lock()

    @property
    def number(self) -> int:
        return self._record.number

    @property
    def last_write(self) -> int:
        return self._record.last_write

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata values that are committed along with the tables."""
        return self._record.notes

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written."""
        write_id, _ = self._write(table, df, table.name)
        return self._scan(table, [f"{self._record.staging}/{table.name}"], [write_id])

    def clear(self, *tables: Table) -> None:
        """Remove the data that earlier commits wrote to the given tables."""
        for table in tables:
            self._record.parts.pop(table.name, None)
            self._record.replaced += [
                f"{root}/{table.pattern()}" for root in super()._homes(table)
            ]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the rows as written."""
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, *to_clear: object
    ) -> None:
        """Overwrite the partitions in ``df``, clear those in ``to_clear``, and keep the rest."""
        partition_dirs = [
            dirname(path) for path in self._write(table, df, table.name)[1]
        ]
        partition_dirs += [
            f"{table.name}/{table.partition_by}={value}" for value in to_clear
        ]
        self._record.replaced += [f"{folder}/{WRITE}=*" for folder in partition_dirs]

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Update existing keys using the table's ``merge``, insert new keys and keep the rest.

        If a sum might overflow 64 bits, the whole table is compacted immediately, so an overflow
        fails the job that causes it rather than later readers.
        """
        self._write(table, changes, table.name)
        parts = self._parts(table)
        if len(parts) > 1 and sum(part["peak"] for part in parts) >= MAX_SAFE_SUM:
            self._fold(table, parts[:])
        for age in count():
            level_parts = [part for part in parts if part["age"] == age]
            if len(level_parts) < FOLD_SIZE:
                return
            self._fold(table, level_parts)

    def _homes(self, table: Table) -> list[str]:
        roots = super()._homes(table)
        active = [
            root
            for root in roots
            if f"{root}/{table.pattern()}" not in self._record.replaced
        ]
        return active + [f"{self._record.staging}/{root}" for root in roots]

    def _fold(self, table: Table, parts: list[dict[str, float]]) -> None:
        df = self._scan(table, self._homes(table), [part["write"] for part in parts])
        self._parts(table)[:] = [
            part for part in self._parts(table) if part not in parts
        ]
        self._write(
            table, df, f"_folded/{table.name}", 1 + max(part["age"] for part in parts)
        )

    def _write(
        self, table: Table, df: DataFrame, root: str, age: int = 0
    ) -> tuple[int, list]:
        """Write to the staging directory. Return the write ID and its destination paths."""
        with self._numbering:
            write_id = self._record.last_write = self.last_write + 1
        staging = self._record.staging
        observation = Observation()
        df = table.conform(df)
        peak_expr = table.merge.peak(df) if isinstance(table.merge, SumByKey) else None
        df = table.clustering.arrange(df) if table.clustering else df
        if peak_expr:
            df = df.observe(observation, expr(peak_expr).alias("peak"))

        # Spark writes the partitions, then each one's files move to a subdirectory for this write.
        temp_dir = f"{staging}/{WRITE}-{write_id}"
        writer = df.write.format(table.format).options(**table.options)
        writer.save(self._folder.resolve(temp_dir), partitionBy=table.folder_column)
        dest_paths = []
        for path in (
            self._folder.glob(f"{temp_dir}/*=*") if table.folder_column else [temp_dir]
        ):
            dest_paths.append(f"{root}{path.removeprefix(temp_dir)}/{WRITE}={write_id}")
            self._folder.move(path, f"{staging}/{dest_paths[-1]}")
        self._record.added += dest_paths
        if table.merge and dest_paths:
            peak = observation.get["peak"] if peak_expr else 0
            self._parts(table).append({"write": write_id, "age": age, "peak": peak})
        return write_id, dest_paths


def _build_brace_glob(names: Sequence) -> str:
    return "{" + ",".join(map(str, names)) + "}"


def _get_commit_path(number: int) -> str:
    return f"_commits/{number}.json"
