"""Catalog tables that can be overwritten without data loss.

Overwriting Parquet deletes the old files before the new ones exist, and fails outright when a
table is its own input. So every save writes a new folder and only then points the catalog at it.
An interrupted job leaves the table unchanged, and readers of the old version can finish.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.quoting import quote_identifier, sql_text
from tallyhouse.sources import folders

BATCH_ID = "batch_id"
BATCH_ID_FIELD = StructField(BATCH_ID, LongType())

_STAGING_SUFFIX = "__next"


class TargetTable(NamedTuple):
    """A target table and the columns to select for it from a wider DataFrame."""

    table: str
    columns: Sequence[str]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match the schema."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"Expected {len(schema)} columns {schema.names}, got {df.columns}."
        )
    renamed = df.toDF(*schema.names)
    return renamed.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def create_snapshot(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Conform ``df`` to the schema by position, save it as a temporary table and read it back.

    Replaces any snapshot with the same name. Later changes to the inputs do not affect it.
    """
    spark = df.sparkSession
    table = quote_identifier(name)
    typed_df = conform_to_schema(df, schema)
    spark.catalog.dropTempView(name)
    storage = (
        f"USING parquet OPTIONS (path {sql_text(folders.create_session_folder(spark))})"
    )
    spark.sql(f"CREATE TEMPORARY VIEW {table} {_column_list(schema)} {storage}")
    typed_df.write.insertInto(table)
    return spark.table(table)


def _partition_clause(column: str, value: str) -> str:
    return f"PARTITION ({quote_identifier(column)} = {sql_text(value)})"


def _column_list(schema: StructType) -> str:
    columns = [
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    ]
    return f"({', '.join(columns)})"


@dataclass(frozen=True)
class Namespace:
    """A catalog database and its tables. Assumes one writer per table at a time."""

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, folder: str | None = None) -> Self:
        """Open the database ``name``, creating it in ``folder`` or the warehouse if needed."""
        location = (
            f"LOCATION {sql_text(folders.qualify_path(spark, folder))}"
            if folder
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {location}")
        metadata = dict(
            spark.sql(f"DESCRIBE DATABASE {quote_identifier(name)}").collect()
        )
        return cls(spark, name, unquote(metadata["Location"]))

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty, uniquely named database in the shared folder for an isolated run."""
        name = folders.unique_name("tallyhouse")
        return cls.open(spark, name, f"{folders.shared_root(spark)}/{name}")

    def qualify(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table or view exists, completing any interrupted table swap."""
        return self._is_listed(table) or self._promote_successor(table)

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table or view."""
        if self.exists(table):
            self.spark.catalog.refreshTable(self.qualify(table))
        return self.spark.table(self.qualify(table))

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists(table):
            self._register(table, schema, self._new_version(table), partition_by)

    def create_batched(self, table: str, schema: StructType) -> None:
        """Create an empty table partitioned by batch ID if it does not exist."""
        self.create(table, StructType([*schema, BATCH_ID_FIELD]), BATCH_ID)

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(view)} AS {query}")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, casting columns by position. The column count must match the table's."""
        conform_to_schema(df, self.read(table).schema).write.insertInto(
            self.qualify(table)
        )

    def append_missing(self, table: str, df: DataFrame, key: str) -> None:
        """Append distinct rows with new keys, matching columns by name. Safe to retry."""
        existing_df = self.read(table)
        new_df = df.distinct().join(existing_df.select(key), key, "left_anti")
        new_df.select(existing_df.columns).write.insertInto(self.qualify(table))

    def save(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace the table and read it back. ``df`` may read from the same table."""
        version_path = self.stage(table, df, partition_by)
        self._publish(table, df.schema, version_path, partition_by)
        return self.read(table)

    def stage(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new, unpublished version folder and return its path."""
        version_path = self._new_version(table)
        df.write.parquet(version_path, partitionBy=partition_by)
        return version_path

    def adopt(self, table: str, schema: StructType, folder: str) -> None:
        """Publish a staged folder as the full contents of the table."""
        folders.make_folder(self.spark, folder)
        self._publish(table, schema, folder)

    def adopt_partition(
        self,
        table: str,
        schema: StructType,
        folder: str,
        field: StructField,
        value: int | str,
    ) -> None:
        """Publish a staged folder as a single partition of the table."""
        folders.make_folder(self.spark, folder)
        self.create(table, StructType([*schema, field]), field.name)
        self._point_partitions(table, field.name, {str(value): folder})

    def next_batch_id(self, table: str) -> int:
        """Return the ID after that of the last non-empty batch, or 0 if the table is empty."""
        return (
            self.read(table).agg(F.coalesce(F.max(BATCH_ID) + 1, F.lit(0))).first()[0]
        )

    def save_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any with the same ID so that retries are idempotent."""
        self.adopt_partition(
            table, df.schema, self.stage(table, df), BATCH_ID_FIELD, batch_id
        )

    def save_apart(
        self,
        df: DataFrame,
        condition: Column,
        matching: TargetTable,
        others: TargetTable,
    ) -> None:
        """Split ``df`` on ``condition`` and overwrite both target tables in a single pass."""
        tagged_df = df.withColumn("_side", F.when(condition, 1).otherwise(0))
        version_path = self.stage(matching.table, tagged_df, "_side")
        for side, target in enumerate([others, matching]):
            schema = StructType([df.schema[name] for name in target.columns])
            self.adopt(target.table, schema, f"{version_path}/_side={side}")

    def save_partitions(
        self, table: str, df: DataFrame, column: str, covering: Iterable[int | str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Partitions in ``covering`` are overwritten even if ``df`` has no rows for them. Values must
        be numbers or plain words. The overwrite is atomic per partition, not across partitions.
        """
        version_path = self.stage(table, df, column)
        for value in covering:
            folders.make_folder(self.spark, f"{version_path}/{column}={value}")
        subfolders = folders.list_subfolders(self.spark, version_path)
        paths = {
            name.removeprefix(f"{column}="): f"{version_path}/{name}"
            for name in sorted(subfolders)
        }
        self._point_partitions(table, column, paths)

    def stream_checkpoint(self, table: str) -> str:
        """Return the checkpoint location for the stream that writes to the table.

        The path is stored as a table property, so if the table is dropped the stream starts over
        instead of skipping input whose output no longer exists.
        """
        default_path = f"{self.folder}/streams/{folders.unique_name(table)}"
        return self.fixed_setting(table, "checkpoint", default_path)

    def fixed_setting(self, table: str, name: str, default: object) -> str:
        """Return a table property as a string, initializing it to ``default`` if unset."""
        key = f"tallyhouse.{name}"
        value = self._describe(table).get("table_properties", {}).get(key)
        if value is None:
            value = str(default)
            assignment = f"{sql_text(key)} = {sql_text(value)}"
            self.spark.sql(
                f"ALTER TABLE {self.qualify(table)} SET TBLPROPERTIES ({assignment})"
            )
        return value

    def superseded_folders(self) -> list[str]:
        """List the version folders that are no longer referenced by any catalog table.

        Deleting them is left to an external retention process. Call this against the catalog that
        the jobs use, and only while none of them is writing.
        """
        in_use = set()
        for table in self.spark.catalog.listTables(quote_identifier(self.name)):
            if table.tableType == "EXTERNAL":
                for location in self._locations(table.name):
                    in_use.update(location.split("/"))
        root = f"{self.folder}/versions"
        return [
            f"{root}/{name}"
            for name in sorted(folders.list_subfolders(self.spark, root) - in_use)
        ]

    def _locations(self, table: str) -> Iterator[str]:
        metadata = self._describe(table)
        yield metadata["location"]
        if metadata.get("partition_columns"):
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self.qualify(table)}"
            ).collect():
                yield self._describe(
                    table, _partition_clause(*row.partition.split("="))
                )["location"]

    def _new_version(self, table: str) -> str:
        return f"{self.folder}/versions/{folders.unique_name(table)}"

    def _register(
        self, table: str, schema: StructType, folder: str, partition_by: str | None
    ) -> None:
        folders.make_folder(self.spark, folder)
        table_ddl = f"{_column_list(schema)} USING parquet LOCATION {sql_text(folder)}"
        if partition_by is None:
            self.spark.sql(f"CREATE TABLE {self.qualify(table)} {table_ddl}")
            return
        # Use a temporary name until all partitions are registered in the catalog.
        temp_table = folders.unique_name(f"{table}__draft")
        partitioning = f"PARTITIONED BY ({quote_identifier(partition_by)})"
        self.spark.sql(
            f"CREATE TABLE {self.qualify(temp_table)} {table_ddl} {partitioning}"
        )
        self.spark.catalog.recoverPartitions(self.qualify(temp_table))
        self._rename(temp_table, table)

    def _publish(
        self,
        table: str,
        schema: StructType,
        folder: str,
        partition_by: str | None = None,
    ) -> None:
        """Point the table at the folder. A schema change or partitioning requires a table swap."""
        qualified_name = self.qualify(table)
        if not self.exists(table):
            self._register(table, schema, folder, partition_by)
        elif partition_by is None and self._can_repoint(table, schema):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {sql_text(folder)}"
            )
        else:
            staging_table = table + _STAGING_SUFFIX
            if self._is_listed(staging_table):
                self._retire(staging_table)
            self._register(staging_table, schema, folder, partition_by)
            self._retire(table)
            self._promote_successor(table)

    def _promote_successor(self, table: str) -> bool:
        """Rename the staging table, if any, to ``table`` and return whether it existed."""
        staging_table = table + _STAGING_SUFFIX
        if staging_exists := self._is_listed(staging_table):
            self._rename(staging_table, table)
        return staging_exists

    def _point_partitions(self, table: str, column: str, paths: dict[str, str]) -> None:
        if not paths:
            return
        alter = f"ALTER TABLE {self.qualify(table)}"
        targets = {
            _partition_clause(column, value): sql_text(path)
            for value, path in paths.items()
        }
        clauses = " ".join(
            f"{partition} LOCATION {path}" for partition, path in targets.items()
        )
        try:
            self.spark.sql(f"{alter} ADD {clauses}")
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
            self.spark.sql(f"{alter} ADD IF NOT EXISTS {clauses}")
            for partition, path in targets.items():
                self.spark.sql(f"{alter} {partition} SET LOCATION {path}")

    def _is_listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def _describe(self, table: str, partition: str = "") -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualify(table)} {partition} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def _can_repoint(self, table: str, schema: StructType) -> bool:
        metadata = self._describe(table)
        is_unpartitioned_external = metadata["type"] == "EXTERNAL" and not metadata.get(
            "partition_columns"
        )
        return is_unpartitioned_external and _column_list(
            self.read(table).schema
        ) == _column_list(schema)

    def _retire(self, table: str) -> None:
        """Drop an external table, or rename a managed one so that its files are not deleted."""
        if self._describe(table)["type"] == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualify(table)}")
        else:
            self._rename(table, folders.unique_name(f"{table}__replaced"))

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualify(old_name)} RENAME TO {self.qualify(new_name)}"
        )
