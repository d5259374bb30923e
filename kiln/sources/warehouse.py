"""Warehouse tables kept as immutable Parquet versions behind catalog names.

``Warehouse.replace`` writes a table's new contents into a fresh version
folder and only then points the catalog table ``<layer>.<name>`` at it. A
failed write therefore leaves the previous version readable and complete,
and a rerun replaces contents instead of appending. Readers that resolve
the name see either the old or the new version, never a partial one.
Old version folders are left in place; ``drop_old_versions`` removes those that this
run has written and names the others.

Each publication also leaves a small record beside the versions. Whoever opens a table
looks at the latest record and brings the catalog in line with it, so that every
session sees the latest contents, and a warehouse lives as long as its folder,
whatever catalog a session has.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.sources.workspace import remove

LAYERS = ("bronze", "silver", "gold")
#: How table files are compressed: a third smaller than with Spark's default.
COMPRESSION = "zstd"
#: Table property naming the publication record that a catalog entry stands for.
RECORD = "kiln.record"
#: Version folders written by this process.
_own_versions: set[str] = set()


@dataclass(frozen=True)
class Written:
    """Outcome of one table write."""

    layer: str
    table_name: str
    path: str
    row_count: int
    seconds: float
    schema: StructType


class TextTooLong(ValueError):
    """Raised when a write would store text beyond the column limit."""


def typed_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` cast to a declared schema, column by column, in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def over_limit_flag(df: DataFrame, text_limit: int) -> F.Column:
    """True for rows holding any text value longer than ``text_limit``."""
    flags = [F.length(f.name) > text_limit for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return F.coalesce(out, F.lit(False))


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """Bronze, silver and gold namespaces under one root folder.

    ``prefix`` is put in front of each namespace name, so several warehouses
    can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def ensure_namespace(self, layer: str) -> None:
        """Create the layer's namespace if it is missing."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace(layer)}` "
            f"LOCATION '{_quote(self.root)}/{layer}'"
        )

    def _records(self, layer: str, name: str):
        """(Hadoop file system, folder of publication records)."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}/_published")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def record(self, layer: str, name: str, ddl: str, path: str, partition_col: str = "", parts: dict[str, str] | None = None) -> None:
        """Note what a table's name now stands for."""
        fs, folder = self._records(layer, name)
        known = {"ddl": ddl, "path": path, "partition_col": partition_col, "parts": parts or {}}
        hidden, shown = (self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{dot}{time.time_ns():020d}.json") for dot in (".", ""))
        out = fs.create(hidden)
        out.write(bytearray(json.dumps(known).encode()))
        out.close()
        fs.rename(hidden, shown)

    def latest_record(self, layer: str, name: str) -> str | None:
        """The name of a table's latest publication record."""
        fs, folder = self._records(layer, name)
        if not fs.exists(folder):
            return None
        files = (str(f.getPath().getName()) for f in fs.listStatus(folder))
        return max((f for f in files if not f.startswith(".")), default=None)

    def recorded(self, layer: str, name: str) -> dict | None:
        """The latest publication record of a table, if there is one."""
        latest = self.latest_record(layer, name)
        if latest is None:
            return None
        fs, folder = self._records(layer, name)
        stream = fs.open(self.spark._jvm.org.apache.hadoop.fs.Path(folder, latest))
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _known_record(self, layer: str, name: str) -> str | None:
        """The record that the catalog's table stands for; None if it has no such table."""
        if not self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}"):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()
        return next((r[1] for r in rows if r[0] == RECORD), "")

    def attach(self, layer: str, name: str) -> bool:
        """Bring the session's catalog in line with the latest publication of a table,
        whichever session made it; False if there is no such table."""
        latest, mine = self.latest_record(layer, name), self._known_record(layer, name)
        if latest is None or latest == mine:
            return mine is not None
        self.ensure_namespace(layer)
        known, table, stamp = self.recorded(layer, name), self.qualified(layer, name), f"('{RECORD}' = '{latest}')"
        column, plain = known["partition_col"], self.spark.catalog
        if mine is not None:
            stored = self.spark.table(table)
            whole = not column and not any(c.isPartition for c in plain.listColumns(f"{self.namespace(layer)}.{name}"))
            if whole and stored.schema == StructType.fromDDL(known["ddl"]):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(known['path'])}'")
                self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES {stamp}")
                plain.refreshTable(f"{self.namespace(layer)}.{name}")
                return True
            # Only the catalog's entry goes; the files belong to their versions.
            self.spark.sql(f"DROP TABLE {table}")
        by = f"PARTITIONED BY (`{column}`) " if column else ""
        self.spark.sql(f"CREATE TABLE {table} ({known['ddl']}) USING parquet {by}LOCATION '{_quote(known['path'])}' TBLPROPERTIES {stamp}")
        if known["parts"]:
            places = " ".join(f"PARTITION (`{column}` = {v}) LOCATION '{_quote(p)}'" for v, p in known["parts"].items())
            self.spark.sql(f"ALTER TABLE {table} ADD {places}")
        return True

    def point(self, layer: str, name: str, df_schema_ddl: str, path: str) -> None:
        """Let a table's name stand for the rows in ``path``. A table whose columns
        differ is created anew; only its catalog entry goes, no data."""
        self.record(layer, name, df_schema_ddl, path)
        self.attach(layer, name)

    def new_version_path(self, layer: str, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        path = f"{self.root}/{layer}/{name}/v-{stamp}-{uuid.uuid4().hex[:12]}"
        _own_versions.add(path)
        return path

    def drop_old_versions(self, layer: str, name: str) -> list[str]:
        """Remove the versions of a table that readers of its name no longer see, as far
        as this run has written them. Returns the others, for their owner to remove."""
        known = self.recorded(layer, name) or {"path": "", "parts": {}}
        used = [known["path"], *known["parts"].values()]
        fs, records = self._records(layer, name)
        folder, left = records.getParent(), []
        for version in (f"{self.root}/{layer}/{name}/{f.getPath().getName()}" for f in (fs.listStatus(folder) if fs.exists(folder) else [])):
            if not version.rsplit("/", 1)[1].startswith("v-") or any(u == version or u.startswith(f"{version}/") for u in used):
                continue
            if version in _own_versions:
                remove(self.spark, version)
            else:
                left.append(version)
        return left

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        text_limit: int | None = None,
    ) -> Written:
        """Write a new version of a table without showing it to readers yet.

        With ``schema`` the rows are cast to the declared types first. With
        ``text_limit`` a write holding longer text fails and publishes
        nothing, as a fixed-width text column would refuse the insert.
        Rows (and over-long rows) are counted while they are written, with no
        second scan.
        """
        started = time.perf_counter()
        if schema is not None:
            df = typed_rows(df, schema)
        path = self.new_version_path(layer, name)
        obs = Observation(f"kiln_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if text_limit is not None:
            metrics.append(F.count_if(over_limit_flag(df, text_limit)).alias("too_long"))
        df.observe(obs, *metrics).write.parquet(path, compression=COMPRESSION)
        rows = int(obs.get["rows"])
        if text_limit is not None and int(obs.get["too_long"] or 0) > 0:
            raise TextTooLong(
                f"{layer}.{name}: {obs.get['too_long']} rows hold text longer than {text_limit} characters"
            )
        return Written(layer, name, path, rows, time.perf_counter() - started, df.schema)

    def publish(self, written: Written) -> Written:
        """Let readers of the table's name see a written version."""
        self.point(written.layer, written.table_name, written.schema.toDDL(), written.path)
        return written

    def replace(self, layer: str, name: str, df: DataFrame, schema: StructType | None = None, text_limit: int | None = None) -> Written:
        """Replace a table's whole contents with ``df`` (see ``write``). The name is
        repointed only after the write has committed."""
        return self.publish(self.write(layer, name, df, schema, text_limit))

    def replace_partitions(self, layer: str, name: str, df: DataFrame, partition_col: str) -> Written:
        """Replace only the partitions of a partitioned table that ``df`` holds.

        ``df`` is written into a fresh version folder, partitioned by
        ``partition_col`` (its last column); large partitions are shared by several
        tasks. A table stored whole before is replaced as a whole. Only then
        is each written partition of the catalog table pointed at its new
        folder (or added). Partitions absent from ``df`` are not touched, so
        the cost is that of the rewritten partitions, not of the table. Each
        partition switches as a whole and its old files stay in place, so a
        failure leaves every partition at its old or its new version.
        """
        started = time.perf_counter()
        if df.columns[-1] != partition_col:
            raise ValueError(f"{partition_col} must be the last column of the rows written")
        path = self.new_version_path(layer, name)
        obs = Observation(f"kiln_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        # The set of written partition values is bounded by the partition count.
        observed = df.observe(
            obs, F.count(F.lit(1)).alias("rows"), F.collect_set(partition_col).alias("parts")
        )
        observed.hint("rebalance", F.col(partition_col)).write.partitionBy(partition_col).parquet(path, compression=COMPRESSION)
        written = {str(v): f"{path}/{partition_col}={v}" for v in obs.get["parts"] or []}
        before = self.recorded(layer, name)
        places = before["parts"] if before and before["partition_col"] == partition_col else {}
        in_line = bool(places) and self._known_record(layer, name) == self.latest_record(layer, name)
        self.record(layer, name, df.schema.toDDL(), f"{self.root}/{layer}/{name}", partition_col, places | written)
        if not in_line:
            self.attach(layer, name)
        else:
            table = self.qualified(layer, name)
            for value, place in written.items():
                spec, where = f"PARTITION (`{partition_col}` = {value})", f"LOCATION '{_quote(place)}'"
                self.spark.sql(f"ALTER TABLE {table} {spec} SET {where}" if value in places else f"ALTER TABLE {table} ADD {spec} {where}")
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{RECORD}' = '{self.latest_record(layer, name)}')")
            self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{name}")
        return Written(layer, name, path, int(obs.get["rows"]), time.perf_counter() - started, df.schema)

    def read_version(self, written: Written) -> DataFrame:
        """The exact version a write produced (immune to later repointing)."""
        return self.spark.read.schema(written.schema).parquet(written.path)

    def table(self, layer: str, name: str) -> DataFrame:
        """The table's current version, resolved through the catalog."""
        self.attach(layer, name)
        return self.spark.table(self.qualified(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.attach(layer, name)

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Define or replace a view evaluated on every read."""
        self.ensure_namespace(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")
