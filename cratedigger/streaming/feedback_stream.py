"""Structured Streaming over landed feedback files.

The file source keeps, in its checkpoint, the list of files already processed,
so a restart picks up only files that arrived since; ``availableNow`` processes
everything present and stops, which is how a scheduled pickup runs.

Two kinds of jobs sit on top of it:

* ``load_feedback_stream`` loads each micro-batch into the fact table and the
  user dimension with the same set-based loader as the batch backfill. A batch
  whose files arrive in different micro-batches is re-staged with its new rows.
* stateful aggregates (hourly counts, device totals, cross-batch dedup,
  watermarked hourly counts) use Spark's own streaming state; their results are
  written per micro-batch as snapshots that readers can query at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cratedigger.functions.expressions import flag_count
from cratedigger.operators.cleaning import EVENT_KEY, clean_columns
from cratedigger.plans.pipelines import load_staged, stage_for_load
from cratedigger.plans.warehouse import NULL_PARTITION, Warehouse
from cratedigger.schemas import STAGED_FEEDBACK
from cratedigger.sources.landed_files import flat_events, stream_files
from cratedigger.sources.storage import SnapshotTable, list_subdirs

DAMAGED = StructType([StructField("damaged_file", StringType())])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def raw_feedback_stream(spark: SparkSession, logs_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events of the JSON files landed under ``<logs_root>/<yyyyMMddHH>/`` (or
    ``batch_id=<yyyyMMddHH>/``) as a stream of flat raw rows. A damaged file gives none. A
    file in a folder of another name stops the stream, rather than count as read."""
    return in_hour_folders(flat_events(stream_files(spark, logs_root, max_files_per_trigger)))


def known_batch() -> Column:
    """The hour batch of an event; one without stops the stream."""
    unknown = F.raise_error(F.concat(F.lit("no hour folder in the path of "), F.col("file_name"))).cast("string")
    return F.coalesce("batch_id", unknown)


def in_hour_folders(events: DataFrame) -> DataFrame:
    return events.withColumn("batch_id", known_batch())


def events_or_damage(files: DataFrame) -> DataFrame:
    """The flat raw rows of files in hour folders. A damaged file gives one row that holds only
    its name, as ``damaged_file``."""
    whole_or_one = files.select("file_name", F.coalesce("events", F.array(F.lit(None))).alias("events"), F.col("events").isNull().alias("damaged"))
    rows = flat_events(whole_or_one, keep=["damaged"])
    return rows.withColumns({"damaged_file": F.when(F.col("damaged"), F.col("file_name")), "batch_id": F.when(~F.col("damaged"), known_batch())})


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process what has arrived, and stop. State lies on the executors' disks, not in
    their memory, as it holds every event seen."""
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


# --------------------------------------------------------------------------- loading


def load_feedback_stream(
    spark: SparkSession,
    logs_root: str,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every file that arrived since the last run into the fact table and
    the user dimension, then stop.

    Each micro-batch writes its events, cleaned, to a folder of its own beside the
    checkpoint, stages the hour batches it touches anew from all events landed for them
    and those staged before, and loads them like a batch job. So a batch may arrive in
    several micro-batches, and a stop at any point loses nothing. Users keep the profile
    from the latest batch they are in, whatever the order of arrival. Damaged files are
    passed over; their names lie in ``<checkpoint>-damaged``.
    """
    landed = f"{checkpoint}-landed"

    def process(files: DataFrame, epoch_id: int) -> None:
        # One pass over the files: a damaged one leaves a single row with its name.
        events = clean_columns(events_or_damage(files), keep=["damaged_file"])
        events.write.mode("overwrite").partitionBy("batch_id").parquet(f"{landed}/epoch={epoch_id}")
        folders, nameless = list_subdirs(spark, f"{landed}/epoch={epoch_id}"), f"batch_id={NULL_PARTITION}"
        found = spark.read.schema(DAMAGED).parquet(f"{landed}/epoch={epoch_id}/{nameless}") if nameless in folders else spark.createDataFrame([], DAMAGED)
        found.withColumnRenamed("damaged_file", "file_name").write.mode("overwrite").parquet(f"{checkpoint}-damaged/epoch={epoch_id}")
        touched = sorted(f.removeprefix("batch_id=") for f in folders if f != nameless)
        if touched:
            arrived = spark.read.schema(STAGED_FEEDBACK).option("basePath", landed).parquet(landed).select(*STAGED_FEEDBACK.fieldNames())
            rows = arrived.where(F.col("batch_id").isin(touched)).unionByName(warehouse.read_staged(touched))
            load = warehouse.next_load()
            load_staged(warehouse, stage_for_load(warehouse, rows, len(touched), load), touched, load)

    files = stream_files(spark, logs_root, max_files_per_trigger)
    _run(spark, files.writeStream.foreachBatch(process), checkpoint)


# --------------------------------------------------------------------------- stateful aggregates


def _snapshot_sink(table: SnapshotTable) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch's complete result as snapshot ``epoch_id``; a
    replayed epoch rewrites the same snapshot."""

    def sink(df: DataFrame, epoch_id: int) -> None:
        table.write(df, version=epoch_id + 1, tag="")

    return sink


def cleaned_stream(raw: DataFrame) -> DataFrame:
    """Per-row cleaning of a raw stream (stateless)."""
    return clean_columns(raw)


def hourly_counts_stream(
    spark: SparkSession, logs_root: str, events_table: SnapshotTable, users_table: SnapshotTable,
    checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Events and purchases per UTC hour of event time, and distinct users per
    hour, maintained while files stream in. No event is dropped for lateness.

    Event counts need per-batch dedup (streaming ``dropDuplicates`` on the event
    key, kept in state); distinct users need a dedup on (hour, user). They are
    two stateful streaming queries over the same files, each with its own
    checkpoint, joined when read.
    """
    clean = cleaned_stream(raw_feedback_stream(spark, logs_root, max_files_per_trigger)).where(
        F.col("interaction_timestamp").isNotNull()
    )
    hour = F.date_trunc("hour", "interaction_timestamp").alias("hour_start")
    events = clean.dropDuplicates(list(EVENT_KEY)).groupBy(hour).agg(
        F.count(F.lit(1)).alias("events"), flag_count("purchased").alias("purchases")
    )
    _run(spark, events.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(events_table)), f"{checkpoint}/events")
    users = clean.select(hour, "user_id").dropDuplicates(["hour_start", "user_id"]).groupBy("hour_start").agg(
        F.count("user_id").alias("users")
    )
    _run(spark, users.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(users_table)), f"{checkpoint}/users")


def read_hourly_counts(events_table: SnapshotTable, users_table: SnapshotTable) -> DataFrame:
    events = events_table.read()
    users = users_table.read()
    return events.join(users, "hour_start", "left").select(
        "hour_start", "events", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "purchases"
    )


def device_totals_stream(
    spark: SparkSession, logs_root: str, table: SnapshotTable, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Running events, purchases, wantlist adds and items per device type, over
    events deduplicated per batch in streaming state."""
    clean = cleaned_stream(raw_feedback_stream(spark, logs_root, max_files_per_trigger))
    totals = clean.dropDuplicates(list(EVENT_KEY)).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("events"),
        flag_count("purchased").alias("purchases"),
        flag_count("added_to_wantlist").alias("wantlist_adds"),
        F.coalesce(F.sum("n_recs_purchased"), F.lit(0)).cast("long").alias("items_purchased"),
    )
    _run(spark, totals.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(table)), checkpoint)


DEDUP_KEY = ["session_id", "user_id", "interaction_timestamp", "email"]


def dedup_events_stream(
    spark: SparkSession, logs_root: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Every event of the stream once for each batch that delivered it. State holds just
    these keys. A micro-batch writes the deliveries that are new to a folder of its own;
    ``read_dedup_events`` makes one row per event of them."""
    clean = cleaned_stream(raw_feedback_stream(spark, logs_root, max_files_per_trigger))
    deliveries = clean.select(*DEDUP_KEY, "batch_id").dropDuplicates()

    def sink(new: DataFrame, epoch_id: int) -> None:
        new.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch_id}")

    _run(spark, deliveries.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def read_dedup_events(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per event across all batches so far: the first batch that delivered it and
    how many batches did."""
    return spark.read.parquet(table_path).groupBy(*DEDUP_KEY).agg(
        F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("deliveries")
    )


def late_events_watermarked_stream(
    spark: SparkSession, logs_root: str, table_path: str, checkpoint: str,
    lateness: str = "1 hour", max_files_per_trigger: int | None = None,
) -> None:
    """Hourly event counts that are final once the watermark (latest event time
    seen minus ``lateness``) passes the end of the hour; events arriving after
    that are dropped by the watermark. Copies of an event count once. Closed hours are appended to a table."""
    clean = cleaned_stream(raw_feedback_stream(spark, logs_root, max_files_per_trigger)).where(
        F.col("interaction_timestamp").isNotNull()
    )
    counts = (
        clean.withWatermark("interaction_timestamp", lateness)
        .dropDuplicates(list(EVENT_KEY))
        .groupBy(F.window("interaction_timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("events"), flag_count("purchased").alias("purchases"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "events", "purchases")
    )
    _run(spark, counts.writeStream.outputMode("append").format("parquet").option("path", table_path), checkpoint)
