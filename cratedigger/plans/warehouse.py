"""The feedback warehouse: tables made of load folders, and a log that says which count.

Each load writes its rows to folders of its own, ``<table>/load=<n>/batch_id=<batch>``, and
ends with one entry in the log. Readers take, for each hour batch, the newest load that
the log names. So they never see half a load, a replayed batch replaces its rows even
if it has none any more, and what was loaded before stays readable by load number.

The user dimension is kept as changes: a load writes one row for each user it touches, and
readers merge these onto the users known before the first load. Reports are made from
totals of each batch's facts. ``fold`` merges both for whole months, so that what readers
merge doesn't grow with the number of loads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cratedigger.operators.dimensions import date_dim, date_dim_of_facts
from cratedigger.operators.loading import fact_dates, merge_user_changes, upsert_user_dim, users_of_changes
from cratedigger.operators.reports import fact_totals, merge_totals
from cratedigger.schemas import FACT_TOTALS, FEEDBACK_FACT, LANDED_EVENTS, LANDED_FILES, LOAD_LOG, STAGED_FEEDBACK, USER_CHANGES, USER_COLUMNS, USER_DIM
from cratedigger.sources.storage import SnapshotTable, delete_folder, list_subdirs, path_exists

STAGED, FACTS, CHANGES, USERS_BEFORE = "feedback_stg", "feedback_fct", "user_changes", "users_before"
#: Events and names of landed files. Of these, all loads count, and readers pick by file.
LANDED, FILES = "landed_events", "landed_files"
TOTALS = "fact_totals"
#: Tables whose rows merge, and how; each has a second one with the merged rows of whole periods.
MERGES = {CHANGES: merge_user_changes, TOTALS: merge_totals}
FOLDED = {table: f"{table}_folded" for table in MERGES}
PERIOD = StructField("period", StringType())
TABLES = {
    STAGED: STAGED_FEEDBACK,
    FACTS: FEEDBACK_FACT,
    CHANGES: USER_CHANGES,
    TOTALS: FACT_TOTALS,
    FOLDED[CHANGES]: StructType([PERIOD, *USER_CHANGES.fields]),
    FOLDED[TOTALS]: StructType([PERIOD, *FACT_TOTALS.fields]),
    LANDED: LANDED_EVENTS,
    FILES: LANDED_FILES,
    USERS_BEFORE: StructType([*USER_DIM.fields, StructField("batch_id", StringType())]),
}
#: Tables whose rows carry the batch as a column: one file for a load, not one for each batch.
UNDIVIDED = (CHANGES, TOTALS, *FOLDED.values(), LANDED, FILES)
#: Log entries of this table say from which load on versions may be read.
CLOSED = "closed"
NOTHING = StructType()
# The folder value that Spark gives to rows without a batch.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def period_of(batch_id: str | None) -> str:
    """The month of an hour batch; rows without a batch have a period of their own."""
    return (batch_id or "")[:6]


@dataclass
class Warehouse:
    """The feedback warehouse under one root folder."""

    spark: SparkSession
    root: str
    calendar: DataFrame | None = None  # dates that count as interaction dates; default: date_dim
    follow_facts: bool = False  # count every date that facts hold, instead of those in the calendar
    made: set[str] = field(default_factory=set)  # load folders that this object wrote

    def __post_init__(self) -> None:
        if self.calendar is None:
            self.calendar = date_dim(self.spark)
        # Tables have a folder for each hour batch. Listing one takes far less than a task does.
        self.spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * self.spark.sparkContext.defaultParallelism)

    def published(self, name: str, schema: StructType) -> SnapshotTable:
        """A table that each build replaces whole."""
        return SnapshotTable(self.spark, f"{self.root}/{name}", schema)

    def calendar_for(self, facts: DataFrame) -> DataFrame:
        """The dates that count for these facts."""
        return date_dim_of_facts(facts) if self.follow_facts else self.calendar

    # ------------------------------------------------------------------- log

    def _log(self) -> list[Row]:
        """One short row for each load, table and hour batch."""
        path = f"{self.root}/loads"
        return self.spark.read.schema(LOAD_LOG).parquet(path).collect() if path_exists(self.spark, path) else []

    def opened(self, log: list[Row] | None = None) -> int:
        """The first load from which on versions may be read."""
        return max((e["load"] for e in (self._log() if log is None else log) if e["table_name"] == CLOSED), default=0)

    def live(self, table: str, as_of: int | None = None) -> dict[str | None, Row]:
        """For each batch of a table, the newest finished load (up to ``as_of``)."""
        log = self._log()
        opened = self.opened(log)
        if as_of is not None and as_of < opened:
            raise ValueError(f"versions before load {opened} are closed")
        entries = [e for e in log if e["table_name"] == table and (as_of is None or e["load"] <= as_of)]
        return {e["batch_id"]: e for e in sorted(entries, key=lambda e: e["load"])}

    def finished_loads(self) -> set[str]:
        """The batches whose load ran to its end."""
        return {b for b in self.live(FACTS) if b is not None}

    def next_load(self) -> int:
        """A number above all loads, those that stopped halfway included."""
        folders = [f for table in TABLES for f in list_subdirs(self.spark, f"{self.root}/{table}")]
        return 1 + max((int(f.removeprefix("load=")) for f in folders if f.startswith("load=")), default=-1)

    def max_feedback_id(self, excluding: Iterable[str] = ()) -> int:
        """Largest feedback id outside the given batches (0 if there is none), so that a
        replay numbers its rows above all others."""
        left = set(excluding)
        return max((e["highest_id"] or 0 for b, e in self.live(FACTS).items() if b not in left), default=0)

    # ------------------------------------------------------------------- tables

    def write(self, table: str, df: DataFrame, load: int, dealt: bool = False, beside: StructType = NOTHING) -> DataFrame:
        """Write the rows of a load, one folder for each batch, and read them back. The
        rebalance hint gives each batch few files; adaptive execution still splits
        a very large one. Rows that are ``dealt`` by batch, or in fair shares for a table
        without batch folders, are written as they lie, which saves a shuffle. Columns
        ``beside`` those of the table are stored for the load itself; readers don't see them."""
        path, rows = f"{self.root}/{table}/load={load}", df.select(*beside.fieldNames(), *TABLES[table].fieldNames())
        if table in UNDIVIDED:
            (rows if dealt else rows.hint("rebalance")).write.parquet(path)
        else:
            (rows if dealt else rows.hint("rebalance", "batch_id")).write.partitionBy("batch_id").parquet(path)
        self.made.add(path)
        return self.read_load(table, load, beside)

    def read_load(self, table: str, load: int, beside: StructType = NOTHING) -> DataFrame:
        """The rows that a load wrote, finished or not."""
        return self.spark.read.schema(StructType([*beside.fields, *TABLES[table].fields])).parquet(f"{self.root}/{table}/load={load}")

    def read_all_loads(self, table: str, loads: Iterable[int] | None = None) -> DataFrame:
        """The rows of every finished load of a table (or of some), with its number as ``load``."""
        schema, base = StructType([*TABLES[table].fields, StructField("load", LongType())]), f"{self.root}/{table}"
        if loads is None:
            log = self._log()
            loads = {e["load"] for e in log if e["table_name"] == table and e["load"] >= self.opened(log)}
        folders = [f for f in (f"{base}/load={n}" for n in sorted(loads)) if path_exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*folders)

    def finish(self, load: int, batches_of: Mapping[str, Iterable[str | None]], closes: bool = False) -> None:
        """Make the load count for some batches of each table, in all tables at once. A batch
        without rows counts as well: earlier ones are gone. With ``closes``, no version
        before this load can be read any more."""
        rows = []
        for table, batches in batches_of.items():
            folders = {f.removeprefix("batch_id=") for f in list_subdirs(self.spark, f"{self.root}/{table}/load={load}")}
            highest: Mapping[str | None, int] = {}
            if table == FACTS and folders:
                highest = dict(self.read_load(FACTS, load).groupBy("batch_id").agg(F.max("feedback_id")).collect())
            rows += [(load, table, b, (b or NULL_PARTITION) in folders, highest.get(b)) for b in batches]
        if closes:
            rows.append((load, CLOSED, None, False, None))
        self.spark.createDataFrame(rows, LOAD_LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def read(self, table: str, batch_ids: Iterable[str | None] | None = None, as_of: int | None = None) -> DataFrame:
        """The rows of a table that count, of all batches or some."""
        chosen, base = None if batch_ids is None else set(batch_ids), f"{self.root}/{table}"
        entries = [e for b, e in self.live(table, as_of).items() if (e["has_rows"] or table in UNDIVIDED) and (chosen is None or b in chosen)]
        if not entries:
            return self.spark.createDataFrame([], TABLES[table])
        if table in UNDIVIDED:  # one short row for each batch says which load counts
            pairs = F.broadcast(self.spark.createDataFrame([(e["batch_id"], e["load"]) for e in entries], "_batch string, _load bigint"))
            rows = self.read_all_loads(table, {e["load"] for e in entries})
            return rows.join(pairs, (F.col("load") == F.col("_load")) & F.col("batch_id").eqNullSafe(F.col("_batch"))).select(*TABLES[table].fieldNames())
        folders = [f"{base}/load={e['load']}/batch_id={e['batch_id'] or NULL_PARTITION}" for e in entries]
        found = self.spark.read.schema(TABLES[table]).option("basePath", base).parquet(*folders)
        return found.select(*TABLES[table].fieldNames())

    def read_staged(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        return self.read(STAGED, batch_ids)

    def read_facts(self, batch_ids: Iterable[str | None] | None = None, as_of: int | None = None) -> DataFrame:
        return self.read(FACTS, batch_ids, as_of)

    def read_users(self, as_of: int | None = None) -> DataFrame:
        """The user dimension: users known before, with the changes of all loads."""
        before = self.read(USERS_BEFORE, as_of=as_of).select(*USER_COLUMNS)
        return upsert_user_dim(before, users_of_changes(self.read_merged(CHANGES, as_of)))

    def ensure_tables(self, fact_seed: DataFrame | None = None, user_seed: DataFrame | None = None) -> None:
        """Create the tables if absent, optionally from facts and users loaded before
        batch tracking (their ``batch_id`` is NULL)."""
        if self.live(FACTS):
            return
        load, no_batch = self.next_load(), F.lit(None).cast("string")
        seeds = {FACTS: fact_seed, USERS_BEFORE: user_seed}
        for table, seed in seeds.items():
            if seed is not None:
                self.write(table, seed.withColumn("batch_id", no_batch), load, dealt=True)
        if fact_seed is not None:
            self.write(CHANGES, fact_dates(self.read_load(FACTS, load), self.calendar_for(self.read_load(FACTS, load))), load)
        self.finish(load, dict.fromkeys([FACTS, USERS_BEFORE, CHANGES], [None]))

    # ------------------------------------------------------------------- merged rows

    def _folds(self, table: str, as_of: int | None = None) -> dict[str, int]:
        """The periods whose folded rows still hold, and the load that wrote them. Once a batch
        that went into them is loaded again or withdrawn, they don't."""
        live, folded = self.live(table, as_of), self.live(FOLDED[table], as_of)
        broken = {period_of(b) for b, e in folded.items() if live[b]["load"] > e["load"]}
        return {period_of(b): e["load"] for b, e in folded.items() if period_of(b) not in broken}

    def read_merged(self, table: str, as_of: int | None = None) -> DataFrame:
        """The rows of a table merged over all batches: folded ones of whole periods where
        these hold, and those of each later batch."""
        folds, schema = self._folds(table, as_of), TABLES[table].fieldNames()
        covered = {b for b in self.live(FOLDED[table], as_of) if period_of(b) in folds}
        rows = self.read(table, self.live(table, as_of).keys() - covered, as_of)
        if folds:
            pairs = F.broadcast(self.spark.createDataFrame(list(folds.items()), "period string, load bigint"))  # one row for each month
            rows = rows.unionByName(self.read_all_loads(FOLDED[table], folds.values()).join(pairs, ["period", "load"], "left_semi").select(*schema))
        return MERGES[table](rows).select(*schema)

    def total_facts(self) -> None:
        """Store the totals of the batches loaded, replaced or withdrawn since the last time.
        The facts of other batches aren't read."""
        facts, totals, opened = self.live(FACTS), self.live(TOTALS), self.opened()
        due = [b for b, e in facts.items() if b not in totals or totals[b]["load"] < max(e["load"], opened)]
        if due:
            load = self.next_load()
            self.write(TOTALS, fact_totals(self.read_facts(due)), load)
            self.finish(load, {TOTALS: due})

    def fold(self) -> None:
        """Merge the user changes and fact totals of each month that has batches loaded since it
        was last folded. Results stay the same; reading them takes less. Run it now and
        then, such as once a day."""
        self.total_facts()
        load, batches_of = self.next_load(), {}
        for table, merge in MERGES.items():
            live, folded, folds = self.live(table), self.live(FOLDED[table]), self._folds(table)
            due = {period_of(b) for b in live if b not in folded or period_of(b) not in folds}
            batches = [b for b in live if period_of(b) in due]
            if batches:
                rows = self.read(table, batches).withColumn("period", F.substring(F.coalesce("batch_id", F.lit("")), 1, 6))
                self.write(FOLDED[table], merge(rows, ["period"]), load)
                batches_of[FOLDED[table]] = batches
        if batches_of:
            self.finish(load, batches_of)

    # ------------------------------------------------------------------- expiry

    def expire(self) -> list[str]:
        """Remove the folders that no reader opens any more and that this object wrote.
        Returns those written by others, which the store's own retention has to remove."""
        left, opened = [], self.opened()
        for table in TABLES:
            live = {f"load={e['load']}/batch_id={b or NULL_PARTITION}" for b, e in self.live(table).items()}
            for folder in list_subdirs(self.spark, f"{self.root}/{table}"):
                path = f"{self.root}/{table}/{folder}"
                if table in UNDIVIDED:
                    gone = [path] if int(folder.removeprefix("load=")) < opened else []
                else:
                    gone = [f"{path}/{part}" for part in list_subdirs(self.spark, path) if f"{folder}/{part}" not in live]
                for old in gone:
                    if path in self.made:
                        delete_folder(self.spark, old)
                    else:
                        left.append(old)
        return left
