"""Load jobs: raw files to bronze, bronze to silver, silver to gold.

Every table write goes through ``Warehouse.replace``: a failed write leaves
the previous version readable, and a rerun replaces rather than appends.
Each job records one audit row per table (rows, seconds, status, error) and
raises after recording a failure, so errors are never swallowed.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln import rules
from kiln.operators.quality import count_violations
from kiln.plans import checks, gold, silver
from kiln.schemas import BRONZE, GOLD, schema
from kiln.sources import csv
from kiln.sources.warehouse import COMPRESSION, TextTooLong, Warehouse, Written, over_limit_flag
from kiln.sources.workspace import temporary

AUDIT_SCHEMA = schema(
    "layer string, table_name string, row_count bigint, seconds double, status string, error string"
)


class LoadFailed(RuntimeError):
    """A load step failed; ``audit`` holds the rows recorded so far."""

    def __init__(self, message: str, audit: "LoadAudit") -> None:
        super().__init__(message)
        self.audit = audit


@dataclass
class LoadAudit:
    """Audit rows of one load run. With ``publish`` off its tables are written, and its
    later steps read them, but readers of the warehouse do not see them yet."""

    rows: list[tuple] = field(default_factory=list)
    written: dict[tuple[str, str], Written] = field(default_factory=dict)
    notes: dict[tuple[str, str], str] = field(default_factory=dict)
    publish: bool = True

    def ok(self, w: Written) -> None:
        note = self.notes.get((w.layer, w.table_name))
        self.rows.append((w.layer, w.table_name, w.row_count, w.seconds, "ok", note))
        self.written[(w.layer, w.table_name)] = w

    def failed(self, layer: str, table: str, seconds: float, error: BaseException) -> None:
        self.rows.append((layer, table, None, seconds, "failed", f"{type(error).__name__}: {error}"))

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The audit rows as a DataFrame (one row per table written)."""
        return spark.createDataFrame(self.rows, AUDIT_SCHEMA)

    def counts(self, spark: SparkSession, layer: str | None = None) -> DataFrame:
        df = self.to_df(spark)
        if layer is not None:
            df = df.where(F.col("layer") == layer)
        return df


#: Tables of one layer that are written side by side.
TABLES_AT_ONCE = 4


def _run_steps(warehouse: Warehouse, audit: LoadAudit, layer: str, steps: Mapping[str, Callable[[], Written]]) -> list[Written]:
    """Write tables that do not depend on each other, several at a time, so that small
    ones do not wait for the last task of a large one. They are published in order, up
    to the first that failed, as if they had been loaded one by one."""

    def attempt(step: Callable[[], Written]) -> tuple[float, Written | Exception]:
        started = time.perf_counter()
        try:
            with temporary(warehouse.spark):
                return 0, step()
        except Exception as exc:  # recorded and raised below
            return time.perf_counter() - started, exc

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        results = list(pool.map(inheritable_thread_target(warehouse.spark)(attempt), steps.values()))
    for table, (seconds, result) in zip(steps, results):
        if isinstance(result, Exception):
            audit.failed(layer, table, seconds, result)
            raise LoadFailed(f"{layer}.{table} failed: {result}", audit) from result
        audit.ok(warehouse.publish(result) if audit.publish else result)
    return [w for _, w in results]


def load_bronze(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(BRONZE),
    max_errors: int = 0,
    audit: LoadAudit | None = None,
    text_limit: int | None = None,
) -> LoadAudit:
    """Refresh the raw tables from ``<source_dir>/<table>.csv`` (a file or a
    folder of files), typed by position.

    Bad rows are kept as raw text in ``<table>_rejects``. With more than
    ``max_errors`` of them (by default, with any) the new version is not
    published and the load fails; otherwise the audit row tells their number. ``text_limit`` (for example
    ``kiln.schemas.TEXT_LIMIT``) makes text longer than the column limit fail
    the load as well; by default long text is kept and reported by
    ``check_text_length``.
    """
    audit = audit or LoadAudit()

    def load(name: str) -> Callable[[], Written]:
        def step() -> Written:
            raw = csv.csv_bulk_load(spark, f"{source_dir.rstrip('/')}/{name}.csv", BRONZE[name])
            obs = Observation(f"kiln_bad_{name}_{time.monotonic_ns()}")
            flagged = raw.observe(obs, F.count_if(csv.bad_row_flag()).alias("bad"))
            path = warehouse.new_version_path("bronze", name)
            good = csv.good_rows(flagged)
            rows_obs = Observation(f"kiln_rows_{name}_{time.monotonic_ns()}")
            started = time.perf_counter()
            metrics = [F.count(F.lit(1)).alias("rows")]
            if text_limit is not None:
                metrics.append(F.count_if(over_limit_flag(good, text_limit)).alias("too_long"))
            good.observe(rows_obs, *metrics).write.parquet(path, compression=COMPRESSION)
            bad = int(obs.get["bad"] or 0)
            if bad:
                rejects = raw.where(csv.bad_row_flag()).withColumnRenamed(csv.CORRUPT, "line")
                warehouse.replace("bronze", f"{name}_rejects", rejects)
                audit.notes[("bronze", name)] = f"{bad} bad rows set aside in {name}_rejects"
            if bad > max_errors:
                raise csv.TooManyBadRows(f"{name}: {bad} bad rows, more than {max_errors}")
            if text_limit is not None and int(rows_obs.get["too_long"] or 0) > 0:
                raise TextTooLong(f"bronze.{name}: text longer than {text_limit} characters")
            return Written("bronze", name, path, int(rows_obs.get["rows"]),
                           time.perf_counter() - started, BRONZE[name])

        return step

    _run_steps(warehouse, audit, "bronze", {name: load(name) for name in tables})
    return audit


def load_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
    tables: Sequence[str] = tuple(silver.BUILDERS),
    audit: LoadAudit | None = None,
    text_limit: int | None = None,
) -> LoadAudit:
    """Refresh the cleansed tables from the raw ones, one load stamp per run.

    ``text_limit`` fails a table whose text exceeds the column limit.
    """
    audit = audit or LoadAudit()

    def load(name: str) -> Callable[[], Written]:
        return lambda: warehouse.write("silver", name, silver.BUILDERS[name](bronze[name], as_of), text_limit=text_limit)

    _run_steps(warehouse, audit, "silver", {name: load(name) for name in tables})
    return audit


def resume_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    warehouse: Warehouse,
    previous: LoadAudit,
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
) -> LoadAudit:
    """Finish a silver load that stopped part-way.

    Tables the stopped run wrote with the same ``as_of`` are already complete
    (each write is published only after it commits), so only the others are
    loaded. The result equals one uninterrupted run.
    """
    done = {t for (layer, t), _ in previous.written.items() if layer == "silver"}
    todo = [t for t in silver.BUILDERS if t not in done]
    resumed = LoadAudit(rows=[r for r in previous.rows if r[4] == "ok"], written=dict(previous.written))
    return load_silver(spark, bronze, warehouse, as_of, tables=todo, audit=resumed)


def silver_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The current silver tables, resolved through the catalog."""
    return {name: warehouse.table("silver", name) for name in silver.BUILDERS}


def build_gold(
    spark: SparkSession,
    silver_dfs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    audit: LoadAudit | None = None,
) -> LoadAudit:
    """Materialise the two dimensions and the fact from one silver snapshot.

    The fact is keyed against the dimension versions just written, so every
    non-NULL fact key exists in the written dimensions.
    """
    audit = audit or LoadAudit()
    s = silver_dfs
    dc, dp = _run_steps(warehouse, audit, "gold", {
        "dim_customers": lambda: warehouse.write(
            "gold", "dim_customers", gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])),
        "dim_products": lambda: warehouse.write(
            "gold", "dim_products", gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])),
    })
    _run_steps(warehouse, audit, "gold", {"fact_sales": lambda: warehouse.write(
        "gold", "fact_sales",
        gold.fact_sales(s["crm_sales_details"], warehouse.read_version(dp), warehouse.read_version(dc)))})
    return audit


def gold_tables(warehouse: Warehouse, audit: LoadAudit) -> dict[str, DataFrame]:
    """The gold versions a build wrote, read from the exact versions."""
    return {name: warehouse.read_version(audit.written[("gold", name)]) for name in GOLD}


def write_audit(spark: SparkSession, warehouse: Warehouse, audit: LoadAudit, run_id: str) -> None:
    """Append the run's audit rows to ``ops.load_audit`` (kept across runs)."""
    warehouse.ensure_namespace("ops")
    path = f"{warehouse.root}/ops/load_audit"
    audit.to_df(spark).withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(path)


@contextmanager
def audited(spark: SparkSession, warehouse: Warehouse, run_id: str) -> Iterator[LoadAudit]:
    """An audit whose rows are stored when the run ends, well or not."""
    audit = LoadAudit()
    try:
        yield audit
    finally:
        write_audit(spark, warehouse, audit, run_id)


def refresh_warehouse(
    spark: SparkSession, extract_dir: str, warehouse: Warehouse, as_of: dt.datetime = rules.DEFAULT_AS_OF, run_id: str = "refresh"
) -> LoadAudit:
    """Extract files to bronze, silver and gold, then the quality report. The same
    named tables are replaced on every run, and the audit is stored even if a
    table fails."""
    with audited(spark, warehouse, run_id) as audit:
        load_bronze(spark, extract_dir, warehouse, audit=audit)
        bronze = {name: warehouse.table("bronze", name) for name in BRONZE}
        load_silver(spark, bronze, warehouse, as_of, audit=audit)
        build_gold(spark, silver_tables(warehouse), warehouse, audit)
        with temporary(spark):
            report = quality_report(bronze, silver_tables(warehouse), gold_tables(warehouse, audit), as_of)
            warehouse.replace("ops", "quality_report", report)
    return audit


def refresh_behind_checks(
    spark: SparkSession, extract_dir: str, warehouse: Warehouse, as_of: dt.datetime = rules.DEFAULT_AS_OF, run_id: str = "refresh"
) -> DataFrame:
    """Refresh the warehouse, but only if its quality checks got no worse: per check, the
    violations in the new tables, whether these are more than in the tables that readers
    see, and whether the new tables were published.

    All new tables are written and checked before readers see any of them. They are then
    published one right after the other, or not at all."""
    written = lambda layer, names: {name: warehouse.read_version(audit.written[(layer, name)]) for name in names}
    audit = LoadAudit(publish=False)
    try:
        load_bronze(spark, extract_dir, warehouse, audit=audit)
        bronze = written("bronze", BRONZE)
        load_silver(spark, bronze, warehouse, as_of, audit=audit)
        silver_dfs = written("silver", BRONZE)
        build_gold(spark, silver_dfs, warehouse, audit)
    finally:
        write_audit(spark, warehouse, audit, run_id)
    with temporary(spark):
        checked = warehouse.write("ops", "quality_report", quality_report(bronze, silver_dfs, written("gold", GOLD), as_of))
    report = warehouse.read_version(checked).select("check_name", "violations")
    before = {}
    if warehouse.exists("ops", "quality_report"):
        before = {r.check_name: r.violations for r in warehouse.table("ops", "quality_report").collect()}
    rows = [(r.check_name, r.violations, r.violations > before.get(r.check_name, r.violations)) for r in report.collect()]
    good = not any(worse for _, _, worse in rows)
    for version in [*audit.written.values(), checked] if good else []:
        warehouse.publish(version)
    return spark.createDataFrame([(*r, good) for r in rows], "check_name string, violations bigint, worse boolean, published boolean")


def quality_report(
    bronze: Mapping[str, DataFrame],
    silver_dfs: Mapping[str, DataFrame],
    gold_dfs: Mapping[str, DataFrame],
    as_of: dt.datetime = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """One row per check: table read, check name, violating rows, passed.

    All checks of a table are counted in one scan of its columns that they need."""
    tables = {f"bronze.{k}": v for k, v in bronze.items()}
    tables |= {f"silver.{k}": v for k, v in silver_dfs.items()} | {f"gold.{k}": v for k, v in gold_dfs.items()}
    counts = [
        count_violations(tables[name], table_rules).select(F.lit(name).alias("table_name"), "check_name", "violations")
        for name, table_rules in checks.table_rules(as_of).items()
    ]
    fact = "gold.fact_sales"
    orphans = checks.check_fact_orphans(tables[fact], tables["gold.dim_customers"], tables["gold.dim_products"])
    counts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(fact).alias("table_name"), F.lit("check_fact_orphans").alias("check_name"), "violations"))
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("violations") == 0)
