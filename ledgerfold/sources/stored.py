"""Partitioned Parquet tables with atomic commits.

Incremental jobs must tolerate interruption, but plain Parquet has no transactions. Spark therefore writes each
change to a new folder, and the change is committed by one small journal record that lists the folders of each
partition. The record also checkpoints the job's progress, keeping data and progress consistent. A table supports
only one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ledgerfold.folders import Folder, Journal, DiskUsage
from ledgerfold.functions.dates import as_day
from ledgerfold.operators.relational import empty_dataframe
from ledgerfold.operators.tiers import count_runs_to_keep
from ledgerfold.scratch import temporary_copy
from ledgerfold.sources.catalog_views import FolderView, quoted

Revision = Callable[[DataFrame, DataFrame], DataFrame]

# Each append adds a folder to a partition. Above this threshold, compaction merges the small ones.
MAX_FOLDERS_PER_PARTITION = 32

_WRITTEN = "write="
_COMPACTED = "write=compacted-"


class Partitioning(NamedTuple):
    """A table's partitioning scheme. Create one with ``by_date``, ``by_month`` or ``by_hash``."""

    kind: str = "none"
    column: str = ""
    buckets: int = 0

    def label(self, rows: DataFrame) -> Column:
        """Return an expression for each row's partition label."""
        if self.kind == "date":
            return col(self.column).cast("string")
        if self.kind == "month":
            return coalesce(
                as_day(rows, self.column).cast("string").substr(1, 7), lit("undated")
            )
        if self.kind == "hash":
            return pmod(xxhash64(self.column), self.buckets).cast("string")
        return lit("all")

    @property
    def folder_column(self) -> str:
        """The partition column in folder names. Using the date column itself enables partition pruning on it."""
        return self.column if self.kind == "date" else "part"


UNPARTITIONED = Partitioning()


def by_date(column: str) -> Partitioning:
    """Partition by a non-null date column, with yyyy-MM-dd labels."""
    return Partitioning("date", column)


def by_month(column: str) -> Partitioning:
    """Partition by the month (yyyy-MM) of a date, or of a timestamp in UTC. Nulls go to the 'undated' partition."""
    return Partitioning("month", column)


def by_hash(
    spark: SparkSession, column: str, buckets: int | None = None
) -> Partitioning:
    """Hash-partition by a key, with one bucket per core by default. Use ``repartition`` to change the count later."""
    return Partitioning(
        "hash", column, buckets or spark.sparkContext.defaultParallelism
    )


class MergeAggregation(NamedTuple):
    """An aggregation that merges rows with the same ``keys``, using a SQL aggregate for each non-key column."""

    keys: Sequence[str]
    aggregates: dict[str, str]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        return rows.groupBy(*self.keys).agg(
            *(expr(sql).alias(name) for name, sql in self.aggregates.items())
        )


class StoredTable:
    """A table stored at a path. ``partitioning`` and ``folding`` apply on creation; afterwards the saved values apply.

    A table with a merge aggregation (``folding``) is merge-on-read: changes are appended as new rows, which reads and
    compaction aggregate to one row per key. Each key must then always map to the same partition.

    Extra keyword arguments to the write methods are committed as progress metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning = UNPARTITIONED,
        folding: MergeAggregation | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self._data = Folder(spark, f"{path}/data")
        self._journal = Journal(spark, f"{path}/journal")
        state = self._journal.latest()
        self.partitioning = Partitioning(*state.get("partitioning", partitioning))
        self.folding = (
            MergeAggregation(*state["folding"]) if state.get("folding") else folding
        )

    def exists(self) -> bool:
        """Return whether the table has any commit, even a schema-only one."""
        return bool(self._journal.latest())

    def partitions(self) -> list[str]:
        """Return the labels of the non-empty partitions."""
        return sorted(self._journal.latest().get("folders", {}))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition labels of ``rows``."""
        return sorted(
            label
            for (label,) in rows.select(self.partitioning.label(rows))
            .distinct()
            .collect()
        )

    def progress(self) -> dict:
        """Return the progress metadata committed by writers so far."""
        return self._journal.latest().get("progress", {})

    def read(
        self, partitions: Iterable[str] | None = None, folded: bool = True
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits don't affect the result.

        The merge aggregation runs only on partitions changed since they were last merged. ``folded=False`` skips it.
        """
        state = self._state()
        labels = (
            state["folders"]
            if partitions is None
            else state["folders"].keys() & set(partitions)
        )
        to_scan, to_merge = [], []
        for folders in map(state["folders"].get, sorted(labels)):
            (
                to_merge if self.folding and folded and len(folders) > 1 else to_scan
            ).extend(folders)
        df = self._scan(state, to_scan)
        return (
            df.unionByName(self.folding.apply(self._scan(state, to_merge)))
            if to_merge
            else df
        )

    def read_all_files(self) -> DataFrame:
        """Read every row on disk, including superseded and uncommitted rows, for storage metrics or audits."""
        return self._scan(self._state(), self._folders_on_disk())

    def is_exposed(self) -> bool:
        """Return whether a catalog view has been registered for the table."""
        return "view" in self._journal.latest()

    def expose_as(self, database: str, name: str) -> None:
        """Register the table as a catalog view for SQL queries. Every later commit updates the view."""
        state = self._state()
        new_state = state | {"view": [database, name]}
        if new_state != state:
            self._journal.append(new_state, after=state)
        self._update_view(new_state)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit({}, schema, {}, {})

    def replace(self, partitions: Iterable[str], rows: DataFrame, **progress) -> None:
        """Atomically drop the given partitions and append ``rows``.

        ``rows`` may add new columns, which read as null in the remaining partitions.
        """
        dropped_partitions = set(partitions)
        # Skip the shuffle when all rows go to a single partition, as it has no benefit.
        self._change(
            dropped_partitions,
            rows if len(dropped_partitions) == 1 else self._gathered(rows),
            progress,
        )

    def append(self, rows: DataFrame, **progress) -> None:
        """Append rows without shuffling them or rewriting existing files."""
        self._change(set(), rows, progress)

    def overwrite(self, rows: DataFrame, **progress) -> None:
        """Overwrite the whole table, including its schema."""
        state = self._journal.latest()
        new_folders = self._write(self._gathered(rows))
        self._commit(
            state,
            rows.schema,
            {label: [folder] for label, folder in new_folders.items()},
            progress,
        )

    def repartition(self, partitioning: Partitioning) -> None:
        """Rewrite the table with a new partitioning scheme, e.g. more buckets after it has grown."""
        target_table = StoredTable(self.spark, self.path)
        target_table.partitioning = partitioning
        target_table.overwrite(self.read())
        self.partitioning = partitioning

    def fold_in(self, changes_df: DataFrame, **progress) -> None:
        """Append changes, one per key, to a merge-on-read table without reading or rewriting existing rows."""
        if not self.folding:
            raise ValueError(f"{self.path} was created without a folding")
        self._change(set(), self._gathered(changes_df), progress)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Revision | None = None,
        **progress,
    ) -> None:
        """Upsert whole rows, one per key. Only partitions that contain a matching key are rewritten.

        A row may move to another partition, so all existing keys are scanned. ``merge_fn`` receives the changes and
        the existing rows they replace, and returns the rows to write.
        """
        with temporary_copy(changes_df) as staged_df:
            partitions = self.partitions_of(
                self.read().join(staged_df, list(keys), "left_semi")
            )
            self._rewrite(partitions, staged_df, list(keys), merge_fn, progress)

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        **progress,
    ) -> None:
        """Merge changes, one per key, by rewriting their partitions. Other partitions are not read.

        ``combine`` reduces the union of the changes and the matching existing rows to one row per key. Each key must
        always map to the same partition.
        """
        if not self.partitions():
            self.replace([], changes_df, **progress)
            return
        with temporary_copy(changes_df) as staged_df:
            partitions = self.partitions_of(staged_df)
            self._rewrite(
                partitions,
                staged_df,
                list(keys),
                lambda new, old: combine(new.unionByName(old)),
                progress,
            )

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact the small, recent folders of each partition that has more than ``max_folders`` folders."""
        to_compact = {}
        for label, folders in self._state()["folders"].items():
            if len(folders) > max_folders:
                to_compact[label] = folders[
                    count_runs_to_keep(
                        [self._data.usage(folder).size for folder in folders]
                    ) :
                ]
        self._merge_folders(to_compact)

    def merge_small_files(self, small_file_bytes: int) -> None:
        """Compact each fragmented partition into a single folder.

        A partition is fragmented if it has multiple folders, or multiple files averaging under ``small_file_bytes``.
        """

        def is_fragmented(folder: str) -> bool:
            num_files, total_bytes = self._data.usage(folder)
            return (
                num_files > 1
                and total_bytes < num_files * small_file_bytes
                and not folder.startswith(_COMPACTED)
            )

        folders = self._state()["folders"]
        self._merge_folders(
            {
                label: dirs
                for label, dirs in folders.items()
                if len(dirs) > 1 or is_fragmented(dirs[0])
            }
        )

    def usage(self) -> DiskUsage:
        """Return the disk usage of all data files, including superseded ones."""
        return self._data.usage(f"{_WRITTEN}*/*=*")

    def unused_folders(self, retain: timedelta = timedelta(0)) -> list[str]:
        """List folders left by interrupted runs or superseded at least ``retain`` ago."""
        return self._paths(self._expired(retain))

    def reclaim(self, retain: timedelta) -> list[str]:
        """Delete the ``unused_folders`` written by this application and return those left by earlier runs."""
        expired = self._expired(retain)
        self._update_view(self._state(), expired)
        return self._data.reclaim(self._paths(expired))

    def _expired(self, retain: timedelta) -> list[str]:
        referenced = {
            folder
            for state in self._journal.recent(retain)
            for folder in _list_folders(state)
        }
        return [
            folder for folder in self._folders_on_disk() if folder not in referenced
        ]

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self._data.path}/{folder}" for folder in folders]

    def _state(self) -> dict:
        state = self._journal.latest()
        if not state:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return state

    def _folders_on_disk(self) -> list[str]:
        return [
            "/".join(entry.path.split("/")[-2:])
            for entry in self._data.matching(f"{_WRITTEN}*/*=*")
        ]

    def _scan(self, state: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        return (
            reader.option("basePath", self._data.path)
            .parquet(*self._paths(folders))
            .to(schema)
        )

    def _merge_folders(self, to_compact: dict[str, list[str]]) -> None:
        if not to_compact:
            return
        state = self._state()
        df = self._scan(
            state, [folder for folders in to_compact.values() for folder in folders]
        )
        new_folders = self._write(
            self._gathered(self.folding.apply(df) if self.folding else df), _COMPACTED
        )
        folders = dict(state["folders"])
        for label, old_folders in to_compact.items():
            folders[label] = [
                *(folder for folder in folders[label] if folder not in old_folders),
                new_folders[label],
            ]
        self._commit(state, df.schema, folders, {})

    def _rewrite(
        self,
        partitions: list[str],
        changes_df: DataFrame,
        keys: list[str],
        merge_fn: Revision | None,
        progress: dict,
    ) -> None:
        """Rewrite the partitions with the changes applied.

        If Spark finds the changes small enough to broadcast, unchanged rows are copied without a shuffle.
        """
        existing_df = self.read(partitions)
        updated_df = (
            merge_fn(changes_df, existing_df.join(changes_df, keys, "left_semi"))
            if merge_fn
            else changes_df
        )
        unchanged_df = existing_df.join(changes_df, keys, "left_anti").select(
            existing_df.columns
        )
        self._change(
            set(partitions),
            unchanged_df.unionByName(self._gathered(updated_df)),
            progress,
        )

    def _change(
        self, dropped_partitions: set[str], rows: DataFrame, progress: dict
    ) -> None:
        state = self._journal.latest()
        self._check_columns(state, rows)
        folders = {
            label: dirs
            for label, dirs in state.get("folders", {}).items()
            if label not in dropped_partitions
        }
        for label, folder in self._write(rows).items():
            folders[label] = [*folders.get(label, []), folder]
        self._commit(state, rows.schema, folders, progress)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition is written as one file and a large one is split across tasks."""
        if self.partitioning == UNPARTITIONED:
            return rows
        return (
            rows.withColumn("_label", self.partitioning.label(rows))
            .hint("rebalance", "_label")
            .drop("_label")
        )

    def _check_columns(self, state: dict, rows: DataFrame) -> None:
        actual_types = dict(rows.dtypes)
        for field in StructType.fromJson(state["schema"]) if state else []:
            if actual_types.get(field.name) != field.dataType.simpleString():
                raise ValueError(
                    f"{self.path} needs a column {field.name} {field.dataType.simpleString()}"
                )

    def _write(self, rows: DataFrame, prefix: str = _WRITTEN) -> dict[str, str]:
        """Write the rows to a new folder and return each partition's subfolder."""
        if {"write", "part"} & set(rows.columns):
            raise ValueError(
                "The column names write and part are reserved for a stored table's folders"
            )
        partition_col = self.partitioning.folder_column
        labelled_df = rows.withColumn(partition_col, self.partitioning.label(rows))
        output_folder = self._data.own_subfolder(prefix)
        labelled_df.write.partitionBy(partition_col).parquet(
            f"{self._data.path}/{output_folder}"
        )
        labels = [
            entry.path.rpartition("=")[2]
            for entry in self._data.matching(f"{output_folder}/{partition_col}=*")
        ]
        return {label: f"{output_folder}/{partition_col}={label}" for label in labels}

    def _commit(
        self,
        state: dict,
        schema: StructType,
        folders: dict[str, list[str]],
        progress: dict,
    ) -> None:
        record = {
            "partitioning": self.partitioning,
            "folding": self.folding,
            "progress": state.get("progress", {}) | progress,
            "folders": folders,
            "schema": schema.toNullable().jsonValue(),
        }
        self._journal.append(state | record, after=state)
        self._update_view(state | record)

    def _update_view(self, state: dict, expired: Sequence[str] = ()) -> None:
        if "view" in state and self.spark.catalog.databaseExists(
            quoted(state["view"][0])
        ):
            view = FolderView(
                self.spark,
                *state["view"],
                self._data.path,
                self.partitioning.folder_column,
            )
            folders = _list_folders(state)
            aggregates = (
                self.folding.aggregates
                if self.folding and len(folders) > len(state["folders"])
                else {}
            )
            view.point_at(
                folders, StructType.fromJson(state["schema"]), aggregates, expired
            )


def _list_folders(state: dict) -> list[str]:
    return [
        folder for folders in state.get("folders", {}).values() for folder in folders
    ]
