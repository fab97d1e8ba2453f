"""Sources and sinks: raw JSON events, Parquet tables, versioned snapshots.

Paths are plain Hadoop paths, so the same code runs on a local disk, HDFS or an
object store. No table rows are collected on the driver, only folder and file
names, through the Hadoop file system of the session.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField, StructType

from cratedigger.operators.cleaning import nest_events


# --------------------------------------------------------------------------- paths


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs: the session's
    ``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh
    local folder; a cluster session must name a shared folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        conf = jdir.get() if jdir.isDefined() else None
    if conf:
        return conf.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    path = tempfile.mkdtemp(prefix="cratedigger-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df`` kept in the shared checkpoint folder, so that nothing
    before them runs again and a lost executor loses none of them."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark names the files it reads."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark write finished when its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path}/_SUCCESS")


# --------------------------------------------------------------------------- tables


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_release_ids_csv(spark: SparkSession, path: str) -> DataFrame:
    """Release ids from a CSV file with a header row; bad ids become NULL."""
    df = spark.read.option("header", True).csv(path)
    return df.select(F.col("release_id").try_cast("long").alias("release_id"))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with ``schema`` unless one already exists."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# --------------------------------------------------------------------------- snapshots


class SnapshotTable:
    """A table kept as numbered, immutable snapshots ``v<number>[__<tag>]``.

    Writers never touch the snapshot being read: each write goes to a new folder,
    and readers take the newest folder whose write completed. The optional tag
    records what the snapshot covers (for example the last batch loaded).
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[tuple[int, str, str]]:
        out = []
        for name in list_subdirs(self.spark, self.path):
            if not name.startswith("v"):
                continue
            head, _, tag = name[1:].partition("__")
            if head.isdigit() and is_complete(self.spark, f"{self.path}/{name}"):
                out.append((int(head), tag, name))
        return sorted(out)

    def latest(self, below: int | None = None) -> tuple[int, str, str] | None:
        vs = [v for v in self.versions() if below is None or v[0] < below]
        return vs[-1] if vs else None

    def read(self, below: int | None = None) -> DataFrame:
        v = self.latest(below)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{v[2]}")

    def write(self, df: DataFrame, version: int | None = None, tag: str = "") -> str:
        if version is None:
            last = self.latest()
            version = 0 if last is None else last[0] + 1
        name = f"v{version:09d}" + (f"__{tag}" if tag else "")
        target = f"{self.path}/{name}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(target)
        return target


# --------------------------------------------------------------------------- raw events


def write_feedback_json(flat: DataFrame, root: str, max_events_per_file: int = 100_000) -> None:
    """Write raw events as nested JSON Lines, one folder per hour batch:
    ``<root>/<batch_id>/``. ``root`` must not exist yet.

    NULL fields are written as ``null`` so a reader sees every key. JSON Lines
    files can be split, so later reads parallelise inside a file too. Events are brought
    together by batch first, so the number of files follows from the batches and their size, not from how
    the rows lay before. Spark names
    the folders ``batch_id=<id>``; once all are complete they are renamed. A large batch gets
    several files, as one task reads a landed file whole.
    """
    nested = nest_events(flat).drop("file_name")
    nested.hint("rebalance", "batch_id").write.options(ignoreNullFields=False, maxRecordsPerFile=max_events_per_file).partitionBy("batch_id").json(root)
    fs, top = _fs(flat.sparkSession, root)
    path = flat.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in list_subdirs(flat.sparkSession, root):
        if name.startswith("batch_id=") and not fs.rename(path(top, name), path(top, name.removeprefix("batch_id="))):
            raise OSError(f"couldn't rename {root}/{name}")


# --------------------------------------------------------------------------- schemas


def _type_string(dtype) -> str:
    return dtype.simpleString()


def infer_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Column positions, names and Spark SQL types of a stored dataset.

    Parquet schemas come from the files' footers (all files, merged); CSV and JSON
    schemas are inferred by Spark over the whole dataset in parallel.
    """
    reader = spark.read
    if fmt == "parquet":
        df = reader.option("mergeSchema", True).parquet(path)
    elif fmt == "csv":
        df = reader.option("header", True).option("inferSchema", True).csv(path)
    elif fmt == "json":
        df = reader.option("samplingRatio", 1.0).json(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    rows = [(i + 1, f.name, _type_string(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# --------------------------------------------------------------------------- bulk load


def _typed(source: DataFrame, schema: StructType) -> tuple[list[Column], Column]:
    """The columns of ``schema`` from those of ``source``, and the names of the ones that
    hold a value which doesn't fit."""
    by_lower = {c.lower(): c for c in source.columns}
    casts, failures = [], []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            casts.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value, given = F.col(f"`{src}`"), source.schema[src].dataType
        typed = value.try_cast(field.dataType)
        try:
            source.select(typed)
        except AnalysisException:  # no value of this type can become one of the other
            typed = F.lit(None).cast(field.dataType)
        casts.append(typed.alias(field.name))
        bad = typed.isNull()
        if isinstance(given, NumericType) and isinstance(field.dataType, NumericType):
            bad = bad | (typed.try_cast(given) != value)
        failures.append(F.when(value.isNotNull() & bad, F.lit(field.name)))
    failed = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array().cast("array<string>")
    return casts, failed


def load_by_name(
    spark: SparkSession,
    source: DataFrame,
    schema: StructType,
) -> tuple[DataFrame, DataFrame]:
    """Fit rows into a fixed ``schema`` by case-insensitive column name.

    Extra source columns are ignored and missing ones are NULL. Values are cast
    with ``try_cast``; a row where some non-NULL value cannot be typed, or a number
    would change (33.7 as an integer), goes to the rejects frame as it came,
    together with the names of the columns that failed, instead of failing the load
    or silently losing the value. Returns (loaded, rejected).
    """
    casts, failed = _typed(source, schema)
    checked = source.withColumn("failed_columns", failed)
    return checked.where(F.size("failed_columns") == 0).select(*casts), checked.where(F.size("failed_columns") > 0)


def _by_schema(spark: SparkSession, files: list[str]) -> tuple[dict[str, list[str]], list[str]]:
    """Parquet files grouped by schemas that merge, and those without a readable footer.

    Spark reads the footers of a group in parallel. Only where two types clash or a file
    is damaged is the group halved, so a few odd files among many cost a few more reads."""
    groups: dict[str, list[str]] = {}
    waiting, damaged = [files] if files else [], []
    while waiting:
        group = waiting.pop()
        try:
            found = spark.read.option("mergeSchema", True).parquet(*group).schema
            groups.setdefault(found.json(), []).extend(group)
        except (PySparkException, Py4JJavaError):
            if len(group) > 1:
                waiting += [group[: len(group) // 2], group[len(group) // 2 :]]
            else:
                damaged += group
    return groups, damaged


def load_files_by_name(
    spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bulk-load the Parquet files below ``folder`` whose names match ``pattern`` into a fixed
    ``schema`` by case-insensitive column name.

    Each file is read with its own columns and types, so files of different layouts load
    together, and the load goes on past damaged ones. Partition folders give no
    columns: files hold all of their own. Returns three frames: the loaded rows; the
    rejected ones, with file_name, failed_columns and the row as JSON; and one row for each
    file, with loaded_rows, rejected_rows and damaged (not a readable Parquet file).
    """
    finder = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    names = sorted(finder.load(folder).inputFiles())
    groups, damaged = _by_schema(spark, names)
    parts = []
    for found, files in groups.items():
        own = StructType.fromJson(json.loads(found))
        source = spark.read.schema(own).option("ignoreCorruptFiles", True).parquet(*files)
        casts, failed = _typed(source, schema)
        parts.append(source.select(
            F.col("_metadata.file_path").alias("file_name"), failed.alias("failed_columns"),
            F.struct(*casts).alias("typed"), F.when(F.size(failed) > 0, F.to_json(F.struct(*[F.col(f"`{c}`") for c in own.fieldNames()]))).alias("row"),
        ))
    empty = spark.createDataFrame([], StructType([
        StructField("file_name", StringType()), StructField("failed_columns", ArrayType(StringType())), StructField("typed", schema), StructField("row", StringType()),
    ]))
    rows = reduce(DataFrame.unionByName, parts, empty)
    counts = rows.groupBy("file_name").agg(F.count_if(F.size("failed_columns") == 0).alias("loaded_rows"), F.count_if(F.size("failed_columns") > 0).alias("rejected_rows"))
    listed = spark.createDataFrame([(n.replace("file:///", "file:/", 1), n in damaged) for n in names], "file_name string, damaged boolean")
    report = listed.join(counts, "file_name", "left").select("file_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_rows", "rejected_rows")], "damaged")
    return rows.where(F.size("failed_columns") == 0).select("typed.*"), rows.where(F.size("failed_columns") > 0).select("file_name", "failed_columns", "row"), report
