"""Batch pipelines: catalog build, per-batch load, backfill and user refresh.

One loader, ``load_batches``, takes any set of hour batches through staging,
fact append and user upsert in three Spark jobs, and gives the tables that
loading those batches one after another in ``batch_id`` order would give. The
per-batch load, the backfill and the file stream all call it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cratedigger.operators.cleaning import clean_columns, dedup_batches
from cratedigger.operators.dimensions import (
    date_dim,
    release_meta_with_styles,
    release_styles_bridge,
    styles_dim,
)
from cratedigger.operators.loading import place_facts, placed_facts, user_changes
from cratedigger.plans.warehouse import CHANGES, FACTS, STAGED, Warehouse
from cratedigger.schemas import RELEASE_META_COLUMNS, STAGED_FEEDBACK

STAGING_VIEW = "feedback_stg_tmp"
#: Where staged events come among the facts of their batch.
PLACES = StructType([StructField("_part", LongType()), StructField("_place", IntegerType())])


# --------------------------------------------------------------------------- catalog


def build_catalog(spark: SparkSession, raw_catalog: DataFrame, warehouse: Warehouse, **calendar) -> DataFrame:
    """Build and publish release_meta_dim, styles_dim, release_styles_bridge and
    date_dim. Each is a new snapshot that readers see once it is complete, so a
    failed build leaves the earlier version in place. Returns the row count of
    each published table, read back from storage."""

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.published(name, df.schema)
        table.write(df)
        return table.read()

    styles = publish("styles_dim", styles_dim(raw_catalog))
    tables = {
        "release_meta_dim": publish("release_meta_dim", release_meta_with_styles(raw_catalog).select(*RELEASE_META_COLUMNS)),
        "styles_dim": styles,
        "release_styles_bridge": publish("release_styles_bridge", release_styles_bridge(raw_catalog, styles)),
        "date_dim": publish("date_dim", date_dim(spark, **calendar)),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- staging


def batch_files(raw: DataFrame, batch_ids: Sequence[str], suffix: str = "json") -> DataFrame:
    """Raw rows of the given hour batches that come from files ending in ``suffix``."""
    return raw.where(F.col("batch_id").isin(*batch_ids) & F.col("file_name").endswith(suffix))


def stage_batches(warehouse: Warehouse, raw: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Clean the given batches and stage them, replacing only what these batches had
    before. Returns the staged rows."""
    if not batch_ids:
        return warehouse.spark.createDataFrame([], STAGED_FEEDBACK)
    load = warehouse.next_load()
    staged = warehouse.write(STAGED, dedup_batches(clean_columns(batch_files(raw, batch_ids)), len(batch_ids)), load, dealt=True)
    warehouse.finish(load, {STAGED: batch_ids})
    return staged


# --------------------------------------------------------------------------- loading


def stage_for_load(warehouse: Warehouse, events: DataFrame, batches: int, load: int, collapse_anonymous: bool = False) -> DataFrame:
    """Stage the cleaned events of so many batches for ``load_staged``. Which of them become
    facts, and in what order, is settled while they lie together, and stored beside them."""
    placed = place_facts(dedup_batches(events, batches), collapse_anonymous)
    return warehouse.write(STAGED, placed, load, dealt=True, beside=PLACES)


def load_staged(warehouse: Warehouse, staged: DataFrame, batch_ids: Sequence[str], load: int) -> None:
    """Write the facts and the user changes of what ``stage_for_load`` staged, and then
    make the load count. What other loads wrote isn't read."""
    staged.createOrReplaceTempView(STAGING_VIEW)
    try:
        written = warehouse.write(FACTS, placed_facts(staged, warehouse.max_feedback_id(batch_ids)), load, dealt=True)
        warehouse.write(CHANGES, user_changes(staged, written, warehouse.calendar_for(written)), load, dealt=True)
        warehouse.finish(load, dict.fromkeys([STAGED, FACTS, CHANGES], batch_ids))
    finally:
        warehouse.spark.catalog.dropTempView(STAGING_VIEW)


def load_batches(
    warehouse: Warehouse, raw: DataFrame, batch_ids: Sequence[str], collapse_anonymous: bool = False
) -> None:
    """Load hour batches end to end: stage, append facts with new ids, update users.

    The tables afterwards equal those of loading the batches one by one in
    ascending ``batch_id`` order. A replay of a loaded batch replaces its rows, also if
    it has fewer or none now, and numbers its facts above all others. Where a later
    batch is loaded already, users keep their profile from the latest one they are in.
    """
    batch_ids = sorted(batch_ids)
    if not batch_ids:
        return
    load = warehouse.next_load()
    staged = stage_for_load(warehouse, clean_columns(batch_files(raw, batch_ids)), len(batch_ids), load, collapse_anonymous)
    load_staged(warehouse, staged, batch_ids, load)


def withdraw_batches(warehouse: Warehouse, batch_ids: Sequence[str]) -> None:
    """Take batches back out: their staged rows, facts and user changes no longer count, and
    users are as if the batches had never come. Other facts keep all values, and a
    batch that was never loaded changes nothing."""
    known = sorted(warehouse.finished_loads() & set(batch_ids))
    if known:
        load = warehouse.next_load()
        warehouse.write(STAGED, warehouse.spark.createDataFrame([], STAGED_FEEDBACK), load)
        warehouse.finish(load, dict.fromkeys([STAGED, FACTS, CHANGES], known))


def load_feedback_batch(warehouse: Warehouse, raw: DataFrame, batch_id: str, **kw) -> DataFrame:
    """Load one hour batch and return the fact rows appended for it."""
    load_batches(warehouse, raw, [batch_id], **kw)
    return warehouse.read_facts([batch_id])


def batch_ids_of(raw: DataFrame) -> list[str]:
    """The distinct hour batches of a raw table: one short string per hour folder."""
    return sorted(r[0] for r in raw.select("batch_id").where(F.col("batch_id").isNotNull()).distinct().collect())


def load_all_feedback(
    warehouse: Warehouse,
    raw: DataFrame,
    chunk_size: int = 512,
) -> DataFrame:
    """Backfill every batch of ``raw`` not loaded yet, in ascending order, and
    return the complete fact table.

    Batches are loaded in chunks of ``chunk_size`` consecutive batches; each chunk
    is one set-based load, equal to loading its batches one by one. Every batch
    whose load hasn't finished is loaded, whichever others have; a half-written
    chunk never counts and is loaded again.
    """
    done = warehouse.finished_loads()
    pending = [b for b in batch_ids_of(raw) if b not in done]
    for i in range(0, len(pending), chunk_size):
        load_batches(warehouse, raw, pending[i : i + chunk_size])
    return warehouse.read_facts()
