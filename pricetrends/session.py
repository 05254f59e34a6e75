"""Session-level helpers: shared work folders, write-once version folders, catalog table swaps.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that must
cut lineage or stage output write there.  When the setting is absent (as in a
local session) the catalog warehouse folder is used instead, which is shared
storage on any cluster that has a catalog.  Output is published as new version
folders, and tables are re-pointed at them.  Only tables that a step stored for
itself are deleted, by the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and staged output."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share; the warehouse is on a local disk")
    return warehouse.rstrip("/") + "/_pricetrends_work"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """Default output folder for a job, under the shared folder."""
    return f"{shared_dir(spark)}/output/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so iterative plans do not grow without end."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Folders that :func:`stored` wrote in this process and :func:`discard` may delete.
_stored_here: set[str] = set()
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared folder, and read back.

    For results that several later steps read: they are computed once, survive
    the loss of executors and are scanned by column.  The shuffle files of the
    steps behind them are removed once they are written.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_TIDY, "false")
    spark.conf.set(_TIDY, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    _stored_here.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` wrote in this process and that nothing will read again."""
    spark = df.sparkSession
    for folder in {path.rsplit("/", 1)[0].rsplit("/", 1)[-1] for path in df.inputFiles()}:
        for path in [p for p in _stored_here if p.endswith(f"/{folder}")]:
            fs, hadoop_path = _fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            _stored_here.remove(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries (files and folders) directly under ``path``."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def new_version_dir(base: str) -> str:
    """A folder name under ``base`` that no earlier run has used (sortable by creation time).

    Writers never delete: each run writes a new version and readers take the
    newest finished one, so a run that stops half way leaves earlier output
    intact and the next run simply writes another version.
    """
    seconds, nanos = divmod(time.time_ns(), 10**9)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{base.rstrip('/')}/{stamp}{nanos:09d}-{uuid.uuid4().hex[:12]}"


def finished_versions(spark: SparkSession, base: str) -> list[str]:
    """Full paths of the version folders under ``base`` whose write finished, oldest first."""
    out = []
    for name in list_dirs(spark, base):
        path = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            out.append(path)
    return out


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest finished version folder under ``base``, if any."""
    found = finished_versions(spark, base)
    return found[-1] if found else None


def _same_shape(spark: SparkSession, table: str, schema: T.StructType, fmt: str) -> bool:
    """Whether ``table`` only has to be pointed at other files of this schema and format."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    columns, wanted = [[(f.name, f.dataType.simpleString()) for f in fields] for fields in (spark.table(table).schema, schema)]
    return facts.get("Type") == "EXTERNAL" and facts.get("Provider", "").lower() == fmt and "# Partition Information" not in facts and columns == wanted


def point_table(spark: SparkSession, table: str, location: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Make ``table`` the fixed name of the finished files at ``location``.

    A table that has the same columns and format is moved there by one
    statement, so readers always find either the earlier rows or the new
    ones.  Only a table of another shape is dropped and created again.
    Tables are external: earlier files stay where they are, for the owner of
    the storage to expire.  A managed table of the same name is renamed to
    ``<table>_replaced_<unique>`` rather than dropped, because dropping it
    would delete its files.
    """
    if spark.catalog.tableExists(table):
        if _same_shape(spark, table, schema, fmt):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            return spark.table(table)
        if spark.catalog.getTable(table).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {table} RENAME TO {table}_replaced_{uuid.uuid4().hex[:12]}")
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt} LOCATION '{location}'")
    return spark.table(table)


def made_from(spark: SparkSession, table: str) -> str | None:
    """What :func:`replace_table` was told that ``table`` was made from, if it exists."""
    if not spark.catalog.tableExists(table):
        return None
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    folder = (facts.get("Location") or "").rstrip("/").rsplit("/", 1)[-1]
    return folder.partition(".")[2] or None


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None, source: str | None = None) -> DataFrame:
    """Replace all rows of ``table`` with those of ``df``, and return the table.

    The rows are first written in full to a new folder under the shared
    folder, in subfolders by ``partition_by``; only then is the table pointed
    there (see :func:`point_table`).  A run that stops half way leaves the
    previous table untouched, and a rerun gives the same table.  ``source``
    names what the rows were made from (see :func:`made_from`); as part of the
    folder's name, it changes together with the rows.
    """
    location = f"{shared_dir(df.sparkSession)}/tables/{table}/{uuid.uuid4().hex}" + (f".{source}" if source else "")
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(location)
    # Columns that name folders come last.
    fields = sorted(df.schema, key=lambda f: f.name in (partition_by or []))
    return point_table(df.sparkSession, table, location, T.StructType(fields))
