"""Writing ledger tables: run folders, atomic table versions and the clustered layout.

Parquet files cannot be updated in place, so every change to a table is a new
immutable version written next to the old ones. A version becomes current
only after its files are committed: a one-row entry is then appended to the
table's ``_versions`` log, and readers always take the newest entry. A failed
or interrupted write therefore leaves the current table untouched, and
readers never see a half-written version.

Job output goes below the folder named by the session setting
``spark.checkpoint.dir``, which on a cluster must be shared storage. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

VERSION_LOG = StructType([StructField("version", StringType()), StructField("written_at", TimestampType())])


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/ledgerlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str, schema: StructType | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once and read it back, cutting the lineage.

    The result is computed a single time even when several later steps use it,
    and a lost executor re-reads committed files instead of recomputing.
    """
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    reader = df.sparkSession.read
    return reader.schema(schema or df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or nothing if no such path exists; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_version(
    df: DataFrame,
    table_root: str,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and make it current."""
    version = f"v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_root}/{version}")
    spark = df.sparkSession
    entry = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], VERSION_LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{table_root}/_versions")
    return version


def current_version(spark: SparkSession, table_root: str) -> str:
    """Name of the newest committed version of a table."""
    log = spark.read.schema(VERSION_LOG).parquet(f"{table_root}/_versions")
    newest = log.orderBy(F.desc("written_at"), F.desc("version")).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return newest[0]["version"]


def read_current(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The current version of a table under its declared schema."""
    version = current_version(spark, table_root)
    return spark.read.schema(schema).parquet(f"{table_root}/{version}").select(*schema.fieldNames())


class StagedRun:
    """A run whose finished stages are kept, so that a stopped one goes on after the last of them.

    ``folder`` belongs to the run. Stages are kept by name below a fingerprint
    of the inputs, so another input never meets results of the first. A stage
    counts as finished once its files are committed and logged; what a stopped
    attempt left behind is not read.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[DataFrame], *settings: object):
        self.spark = spark
        self.folder = f"{folder}/{fingerprint(inputs, *settings)}"
        #: Names of the stages that this object computed itself.
        self.computed: list[str] = []

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The result of ``build``, computed unless an earlier attempt of the run finished it."""
        root = f"{self.folder}/{name}"
        if read_if_present(self.spark, f"{root}/_versions", VERSION_LOG) is None:
            publish_version(build(), root)
            self.computed.append(name)
        return self.spark.read.parquet(f"{root}/{current_version(self.spark, root)}")


def fingerprint(inputs: Sequence[DataFrame], *settings: object) -> str:
    """Digest of the settings and of the files behind ``inputs``: their paths, sizes and times of change."""
    parts = [repr(settings)]
    for rows in inputs:
        files = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def replace_partitions(
    rows: DataFrame,
    table_path: str,
    partition_by: list[str],
    staging_path: str,
    options: dict[str, str] | None = None,
) -> None:
    """Replace only the partitions of a partitioned table that ``rows`` fall in.

    The rows are first written to ``staging_path`` (committed once), then copied
    over the table with dynamic partition overwrite, which leaves every other
    partition's files untouched. If the copy is interrupted, running it again
    from the staged rows gives the same table.
    """
    staged = stage(rows, staging_path)
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.partitionBy(*partition_by).parquet(table_path)
