"""Writing reports: one dataset per report, replaced on every run.

The reports of a run become valid together, when its manifest names them, so readers never see half a
run; when a database is named, external tables there point to them. Single tables that feed
downstream pivots are replaced in place. The default target is the session's warehouse folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.functions.measures import DEFAULT_DAYS, DEFAULT_MIN_DOC
from stockcover.operators.validation import require_columns, validate_days
from stockcover.plans import coverage as cov
from stockcover.plans.rollups import sales_files
from stockcover.sinks import runs

RUN_REPORTS = (
    "sales_coverage_analysis", "out_of_stock_report", "overstock_report", "unique_product_report",
    "inventory_coverage_report", "zero_sales_report", "out_of_stock_summary", "overstock_summary",
)


def default_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _table(name: str, database: str | None) -> str | None:
    """The catalog name of a report: a database in ``name`` goes before ``database``; None without either."""
    return name if "." in name else f"{database}.{name}" if database else None


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name.replace('.', '/')}"


def write_report(df: DataFrame, root: str, name: str, database: str | None = None,
                 fmt: str = "parquet") -> str:
    """Writes ``df`` to ``root/name``, replacing earlier rows and schema; returns the path.

    With ``database``, the dataset is also (re)registered as the external table
    ``database.name``, so catalog readers see the new rows and schema.
    """
    path, table = _path(root, name), _table(name, database)
    writer = df.write.mode("overwrite").format(fmt).option("path", path)
    if fmt == "csv":
        writer = writer.option("header", True)
    if table:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {table.rpartition('.')[0]}")
        writer.saveAsTable(table)
    else:
        writer.save()
    return path


def replace_table(df: DataFrame, name: str, root: str, database: str = "default") -> str:
    """Creates or replaces the catalog table ``database.name`` with the rows and schema of
    ``df``, stored at ``root/name``."""
    return write_report(df, root, name, database)


class ReportRun:
    """The reports of one run, which become valid together (see ``sinks.runs``)."""

    def __init__(self, spark: SparkSession, root: str, run: str = "", fmt: str = "parquet"):
        self.spark, self.root, self.run, self.fmt = spark, root.rstrip("/"), run, fmt
        self.folder = runs.new_folder()
        self.written: dict[str, DataFrame] = {}

    def write(self, name: str, report: DataFrame) -> DataFrame:
        """Writes a report and returns the written copy, from which further ones can be derived."""
        path = write_report(report, f"{self.root}/{self.folder}", name, fmt=self.fmt)
        self.written[name] = self.spark.read.schema(report.schema).format(self.fmt).option("header", True).load(path)
        return self.written[name]

    def publish(self, skip_empty: Sequence[str] = ("zero_sales_report",), database: str | None = None) -> dict[str, int]:
        """Names the written reports in the manifest, but for those of ``skip_empty`` without rows, and returns
        the number of rows of each report. With ``database``, its tables are pointed to the new reports."""
        counts = [df.agg(F.lit(name).alias("name"), F.count("*").alias("rows")) for name, df in self.written.items()]
        rows = {row.name: row.rows for row in reduce(DataFrame.unionByName, counts).collect()}
        valid = [name for name in self.written if rows[name] or name not in skip_empty]
        runs.publish(self.spark, self.root, {self.run: [(name, rows[name], f"{self.folder}/{name.replace('.', '/')}", self.fmt) for name in valid]})
        for name in self.written:
            if table := _table(name, database):
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rpartition('.')[0]}")
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                if name in valid:
                    options = {"header": "true"} if self.fmt == "csv" else {}
                    self.spark.catalog.createTable(table, _path(f"{self.root}/{self.folder}", name), self.fmt, self.written[name].schema, **options)
        return rows


def write_reports(reports: dict[str, DataFrame], root: str, fmt: str = "parquet",
                  database: str | None = None, skip_empty: Sequence[str] = ("zero_sales_report",)) -> dict[str, bool]:
    """Writes the reports as one run below ``root`` that replaces the one before. A report named in
    ``skip_empty`` is valid only when it has rows. Returns whether each report is."""
    if not reports:
        return {}
    run = ReportRun(next(iter(reports.values())).sparkSession, root, fmt=fmt)
    for name, report in reports.items():
        run.write(name, report)
    return {name: rows > 0 or name not in skip_empty for name, rows in run.publish(skip_empty, database).items()}


def write_load(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Writes one table as a run of its own, which replaces the one before, and returns the written copy."""
    run = ReportRun(df.sparkSession, root or f"{default_root(df.sparkSession)}/stockcover_loads", name)
    written = run.write(name, df)
    run.publish(skip_empty=())
    return written


def read_report(spark: SparkSession, root: str, name: str, run: str = "") -> DataFrame:
    """A report of the latest complete run; ``FileNotFoundError`` if that run has none of this name."""
    return runs.read_published(spark, root, name, run)


def process_exports_run(sales: DataFrame, master: DataFrame, inventory: DataFrame,
                        days: int = DEFAULT_DAYS, root: str | None = None,
                        database: str | None = None, min_doc: float = DEFAULT_MIN_DOC, run: str = "") -> DataFrame:
    """Produces and writes every report of one run; returns (report, rows, written).

    The day count and required columns are validated before anything is written. The sales
    coverage is written first and the other reports are derived from the written copy, which
    cuts the lineage and lets every report share one computation of it. All reports become valid
    together, replacing those of the ``run`` of this name; the zero-sales report only when it has rows.
    """
    validate_days(days)
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    spark = sales.sparkSession
    reports = ReportRun(spark, root or f"{default_root(spark)}/stockcover_reports", run)
    analysis = reports.write("sales_coverage_analysis", cov.sales_coverage_analysis(sales, master, inventory, days))
    reports.write("out_of_stock_report", cov.out_of_stock_report(analysis))
    reports.write("overstock_report", cov.overstock_report(analysis, min_doc))
    reports.write("unique_product_report", cov.unique_product_report(analysis))
    reports.write("out_of_stock_summary", cov.exception_summary(cov.out_of_stock_rows(analysis)))
    reports.write("overstock_summary", cov.exception_summary(cov.overstock_rows(analysis, min_doc)))
    listings = reports.write("inventory_coverage_report", cov.inventory_coverage_report(inventory, analysis, master, days))
    reports.write("zero_sales_report", cov.zero_sales_report(listings))
    rows = reports.publish(database=database)
    return spark.createDataFrame([(name, rows[name], name != "zero_sales_report" or rows[name] > 0) for name in RUN_REPORTS],
                                 "report string, rows long, written boolean")


def publish_period_runs(sales: DataFrame, files: DataFrame, master: DataFrame, inventory: DataFrame, root: str | None = None,
                        periods: Sequence[tuple[date, int]] | None = None, at_once: int = 4) -> DataFrame:
    """One run of all reports for each sales period of ``files`` (or those of ``periods``), over the lines that the
    period's files carried; returns the manifest: ``period_start, days, report, rows``.

    Each run becomes valid as a whole, in any order, and repeating one replaces it alone. ``at_once`` runs
    share the cluster, so that small steps of one don't leave it idle.
    """
    spark = sales.sparkSession
    root = root or f"{default_root(spark)}/stockcover_periods"
    files = sales_files(files).select("file_id", "period_start", F.col("days").cast("int").alias("days")).where("period_start is not null and days is not null")
    known = [tuple(row) for row in files.select("period_start", "days").distinct().orderBy("period_start", "days").collect()]

    def publish(period: tuple[date, int]) -> None:
        own = files.where((F.col("period_start") == period[0]) & (F.col("days") == period[1])).select("file_id")
        process_exports_run(sales.join(own, "file_id", "left_semi"), master, inventory, period[1], root, run=f"{period[0]}/{period[1]}")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(publish, known if periods is None else periods))
    part = F.split("run", "/")
    return runs.published(spark, root).select(part[0].cast("date").alias("period_start"), part[1].cast("int").alias("days"),
                                              F.col("name").alias("report"), "rows")


def refresh_report_tables(sales: DataFrame, master: DataFrame, inventory: DataFrame,
                          days: int = DEFAULT_DAYS, min_doc: float = DEFAULT_MIN_DOC,
                          out_of_stock_table: str = "out_of_stock_data",
                          overstock_table: str = "overstock_data", root: str | None = None,
                          database: str = "default") -> DataFrame:
    """Creates or replaces the two catalog tables that feed downstream pivots with the current
    out-of-stock and overstock reports, schema included; returns (table_name, rows, columns)."""
    validate_days(days)
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    spark = sales.sparkSession
    root = (root or f"{default_root(spark)}/stockcover_tables").rstrip("/")
    analysis = cov.sales_coverage_analysis(sales, master, inventory, days)
    # Both tables come from one computation of the coverage: the rows either needs are kept
    # (memory, then disk) for the two writes; a lost executor's share is recomputed.
    exceptions = analysis.where((F.coalesce("stock", F.lit(0.0)) == 0) | (F.col("doc") >= F.lit(float(min_doc))))
    exceptions = exceptions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_report(cov.out_of_stock_report(exceptions), root, out_of_stock_table, database)
        write_report(cov.overstock_report(exceptions, min_doc), root, overstock_table, database)
    finally:
        exceptions.unpersist()
    parts = []
    for name in (out_of_stock_table, overstock_table):
        table = spark.table(_table(name, database))
        parts.append(table.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(table.columns)).cast("long").alias("columns")))
    return parts[0].unionByName(parts[1])
