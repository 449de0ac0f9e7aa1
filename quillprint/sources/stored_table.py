"""Versioned Parquet tables with atomic commits.

Spark cannot update a plain Parquet directory in place, and an interrupted overwrite destroys it. Each change is
therefore written to a new subdirectory and committed with a small manifest listing the subdirectories that make up the
table. Readers see the previous version until that manifest exists. Small subdirectories are compacted as they
accumulate, so a read opens a bounded number of them. Nothing is deleted here; ``unused_folders`` lists the directories
that can be cleaned up.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from quillprint.sources.filesystem import Folder
from quillprint.sources.tables import create_local_df

MAX_FOLDERS = 16

# Compact changes into the base data once they reach this fraction of its size, which bounds write amplification.
_FOLDING_SHARE = 0.25

_BOOKKEEPING = [
    StructField("_version", IntegerType()),
    StructField("_deleted", BooleanType()),
]


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus any changes committed through this instance.

    Writes accept ``metadata`` that is committed atomically with the data: JSON values, such as a stream's last batch
    ID, or DataFrames that are appended to a metadata log, such as the files just loaded. Jobs use it to make reruns
    idempotent. Only one writer at a time is supported; committing from a stale version raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        latest_version = _find_latest_version(self.folder)
        if latest_version < 0:
            raise FileNotFoundError(f"there is no table at {location}")
        self._state = self.folder.read_json(_get_version_path(latest_version))
        self.schema = StructType.fromJson(self._state["schema"])
        self.key = self._state["key"]

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, schema: StructType, key: Sequence[str]
    ) -> Self:
        """Open the table, creating an empty one if it does not exist."""
        folder = Folder(spark, location)
        if not folder.exists(_get_version_path(0)):
            initial_state = {
                "version": 0,
                "data": [],
                "changes": [],
                "values": {},
                "frames": {},
            }
            folder.commit_json(
                _get_version_path(0),
                initial_state | {"schema": schema.jsonValue(), "key": list(key)},
            )
        table = cls(spark, location)
        if table.schema != schema:
            raise ValueError(
                f"the table at {location} has another schema: {table.schema.simpleString()}"
            )
        return table

    @property
    def version(self) -> int:
        """The number of commits since the table was created."""
        return self._state["version"]

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        return self._current_rows().select(*self.schema.names)

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest metadata value committed under ``name``, or ``default`` if there is none."""
        return self._state["values"].get(name, default)

    def noted_rows(self, name: str, schema: StructType | str) -> DataFrame:
        """Return all rows committed to the named metadata log."""
        return self._scan(self._state["frames"].get(name, []), schema)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows to the table."""
        self._commit(
            metadata,
            data=[
                *self._with_room(self._state["data"], self._scan),
                self._write(self._stamp(df)),
            ],
        )

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, preserving row order. ``df`` may be derived from ``read``."""
        self._commit(metadata, data=[self._write(self._stamp(df))], changes=[])

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``. Each key may appear at most once.

        This is merge-on-read: only the changes are written, so the cost is independent of table size, and ``read``
        applies them.
        """
        changes_df = self._stamp(upserts)
        if deletes is not None:
            tombstones_df = deletes.select(*self.key).withColumns(
                self._bookkeeping(deleted=True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        data_dirs = self._state["data"]
        change_dirs = self._state["changes"]
        get_size = self.folder.size
        if len(change_dirs) >= MAX_FOLDERS and sum(
            map(get_size, change_dirs)
        ) >= _FOLDING_SHARE * sum(map(get_size, data_dirs)):
            data_dirs = [self._write(self._current_rows())]
            change_dirs = []
        self._commit(
            metadata,
            data=data_dirs,
            changes=[
                *self._with_room(change_dirs, self._latest_changes),
                self._write(changes_df),
            ],
        )

    def compact(self) -> None:
        """Rewrite the table with all merges applied, so that reads become plain scans again."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced data directories left by previous versions and failed writes."""
        referenced_dirs = set().union(
            self._state["data"], self._state["changes"], *self._state["frames"].values()
        )
        return [
            self.folder / name
            for name in self.folder.names("rows-*")
            if name not in referenced_dirs
        ]

    def _scan(
        self, dir_names: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        schema = schema or StructType([*self.schema, *_BOOKKEEPING]).toNullable()
        if not dir_names:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self.folder / name for name in dir_names)
        )

    def _current_rows(self) -> DataFrame:
        base_df = self._scan(self._state["data"])
        if not self._state["changes"]:
            return base_df
        changes_df = self._latest_changes(self._state["changes"])
        join_conditions = [
            col(f"old.{name}") == col(f"new.{name}") for name in self.key
        ]
        join_conditions.append(col("old._version") < col("new._version"))
        # Null keys never match a change and would skew the join into a single task, so they bypass it.
        has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in self.key))
        unchanged_df = (
            base_df.where(has_key)
            .alias("old")
            .join(changes_df.alias("new"), join_conditions, "anti")
        )
        return unchanged_df.unionByName(base_df.where(~has_key)).unionByName(
            changes_df.where(~col("_deleted"))
        )

    def _latest_changes(self, dir_names: list[str]) -> DataFrame:
        changes_df = self._scan(dir_names)
        if len(dir_names) == 1:
            return changes_df
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .drop("_age")
        )

    def _with_room(
        self, dir_names: list[str], read_fn: Callable[[list[str]], DataFrame]
    ) -> list[str]:
        """Compact the smallest directories if needed, so that one more can be added within ``MAX_FOLDERS``.

        A large directory is rewritten only once the combined size of the smaller ones reaches its own.
        """
        if len(dir_names) < MAX_FOLDERS:
            return dir_names
        sizes, dir_names = map(
            list,
            zip(
                *sorted((self.folder.size(name), name) for name in dir_names),
                strict=True,
            ),
        )
        last_index = max(
            (i for i in range(1, len(sizes)) if sizes[i] <= sum(sizes[:i])), default=1
        )
        return [
            *dir_names[last_index + 1 :],
            self._write(read_fn(dir_names[: last_index + 1])),
        ]

    def _extended_ledger(self, name: str, df: DataFrame) -> list[str]:
        existing_dirs = self._with_room(
            self._state["frames"].get(name, []),
            lambda dir_names: self._scan(dir_names, df.schema),
        )
        return [*existing_dirs, self._write(df)]

    def _bookkeeping(self, deleted: bool) -> dict:
        return {"_version": lit(self.version + 1), "_deleted": lit(deleted)}

    def _stamp(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"rows of {df.schema.simpleString()} do not fit {self.schema.simpleString()}"
            )
        return df.withColumns(self._bookkeeping(deleted=False))

    def _write(self, df: DataFrame) -> str:
        dir_name = f"rows-{self.version + 1:08d}-{uuid.uuid4().hex}"
        df.write.parquet(self.folder / dir_name)
        return dir_name

    def _commit(self, metadata: dict[str, Any], **updated_dirs: list[str]) -> None:
        json_values = {
            name: value
            for name, value in metadata.items()
            if not isinstance(value, DataFrame)
        }
        log_dirs = {
            name: self._extended_ledger(name, df)
            for name, df in metadata.items()
            if name not in json_values
        }
        state = self._state | updated_dirs
        state.update(
            version=self.version + 1,
            frames=state["frames"] | log_dirs,
            values=state["values"] | json_values,
        )
        self.folder.commit_json(_get_version_path(state["version"]), state)
        self._state = state


def _get_version_path(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Return the latest version, or -1 if there is none. Versions are contiguous, so binary search avoids a listing."""

    def is_missing(version: int) -> bool:
        return not folder.exists(_get_version_path(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_missing) - 1
