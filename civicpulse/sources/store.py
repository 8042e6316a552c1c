"""A store of named report tables on shared storage.

Each write of a report goes to a new version folder
``<root>/<name>/version=<n>`` and becomes visible only when a row naming that
version is appended to the commit table ``<root>/_commits``.  Readers always
open the latest committed version, so:

* a later store fully replaces the earlier contents, even when smaller;
* a failed or stopped write never shows partial rows, and rerunning it
  rewrites the same uncommitted version folder;
* a merge tagged with a batch id is applied at most once per report, because
  the commit that makes it visible also records the batch id.

Old versions stay on storage until the owner deletes them; the store never
deletes anything.  Reading the commit table collects one small aggregate (the
latest version number), never report rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session (tests, a laptop) a
    fresh temporary folder is used and registered as the checkpoint folder.
    On a cluster the setting is required, since a machine-local folder is
    not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="civicpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/civicpulse/{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, label: str = "tables") -> DataFrame:
    """``table``, written once and read back, so that a lost executor never repeats the work before it."""
    path = scratch_folder(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _path_missing(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    try:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
    except Exception:
        return True


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet."""
    empty = spark.createDataFrame([], schema)
    if not _exists(spark, path):
        return empty
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if _path_missing(exc):
            return empty
        raise


class ReportStore:
    """Named report tables under ``root``, with versioned, committed writes.

    One store object is meant to be the only writer of its root while it
    runs; it remembers the versions it committed, so repeated reads and
    writes do not reread the commit table.
    """

    def __init__(self, spark: SparkSession, root: str, data_format: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Format and options of the report folders, passed to Spark's file
        # sources as they are (for example "orc" or "json"); the commit table
        # is always Parquet.
        self.data_format = data_format
        self.options = dict(options or {})
        self._latest: dict[str, int] | None = None
        self._batches: set[tuple[str, str]] = set()

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def commits(self) -> DataFrame:
        """The commit table (empty when nothing was stored yet)."""
        return read_if_present(self.spark, self.commits_path, COMMIT_SCHEMA)

    def _versions(self) -> dict[str, int]:
        if self._latest is None:
            # One row per report name reaches the driver, however long the log.
            latest = self.commits().groupBy("report").agg(F.max("version").alias("version")).collect()
            self._latest = {r["report"]: int(r["version"]) for r in latest}
        return self._latest

    def latest_version(self, name: str) -> int | None:
        return self._versions().get(name)

    def has_batch(self, name: str, batch_id: str) -> bool:
        """True when ``batch_id`` was merged into ``name`` since it was last stored whole.

        A store without a batch id replaces everything, so the batches merged
        before it no longer count.
        """
        if (name, batch_id) not in self._batches:
            found = self.commits().where(F.col("report") == name).agg(
                F.max(F.when(F.col("batch_id") == batch_id, F.col("version"))).alias("merged"),
                F.max(F.when(F.col("batch_id").isNull(), F.col("version"))).alias("whole")).first()
            if (found["merged"] or 0) > (found["whole"] or 0):
                self._batches.add((name, batch_id))
        return (name, batch_id) in self._batches

    def _commit(self, versions: dict[str, int], batch_id: str | None) -> None:
        rows = [(name, v, batch_id) for name, v in versions.items()]
        commit = self.spark.createDataFrame(rows, "report string, version long, batch_id string")
        commit = commit.select("report", "version", "batch_id", F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        self._versions().update(versions)
        if batch_id is None:
            self._batches = {known for known in self._batches if known[0] not in versions}
        else:
            self._batches.update((name, batch_id) for name in versions)

    def write(self, name: str, df: DataFrame, batch_id: str | None = None) -> int:
        """Stores ``df`` as the new contents of report ``name``; returns its version."""
        return self.write_many({name: df}, batch_id)[name]

    def write_many(self, tables: dict[str, DataFrame], batch_id: str | None = None,
                   sought: Sequence[str] = ()) -> dict[str, int]:
        """Stores several reports and makes them visible together with one commit.

        Parquet files get Bloom filters for the columns in ``sought``, which
        readers that look for single values skip row groups by.

        The version folders are written by concurrent Spark jobs; the commit
        happens only after every write has succeeded.
        """
        versions = {name: (self.latest_version(name) or 0) + 1 for name in tables}
        filters = {f"parquet.bloom.filter.enabled#{column}": "true" for column in sought} if self.data_format == "parquet" else {}

        def save(name: str) -> None:
            (tables[name].write.mode("overwrite").format(self.data_format).options(**filters, **self.options)
             .save(self.version_path(name, versions[name])))

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            for done in [pool.submit(save, name) for name in tables]:
                done.result()
        self._commit(versions, batch_id)
        return versions

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed contents of report ``name``.

        With ``schema`` the columns are read by name with those types; an empty
        stored report still yields them.
        """
        version = self.latest_version(name)
        if version is None:
            raise KeyError(f"no stored report named {name!r} under {self.root}")
        reader = self.spark.read.format(self.data_format).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(self.version_path(name, version))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def row_count(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """One row ``(report, row_count)`` for the latest contents of ``name``."""
        df = self.read(name, schema)
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
