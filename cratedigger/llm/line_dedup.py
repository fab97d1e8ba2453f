"""Remove passages that repeat across documents, wherever in a line they start.

A text is cut into short pieces at places that its own words choose: ends of
sentences, and words with a low hash where a sentence is long. A copied passage is
therefore cut alike in every text, whatever stands around it and however its lines
are broken. Every three consecutive pieces are hashed as one window, and so are
every three consecutive lines, which may be as short as a word. The windows overlap.
One that occurs again later (in order of doc_id, then of position) marks its words
there, and the marked words are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cratedigger.llm.arrow_text import joined_bytes, slices, word_spans
from cratedigger.llm.repetition import MEASURE_BYTES, RollingHash
from cratedigger.sources.storage import new_run_dir

WINDOW = 3
#: A piece ends at the best place among so many words on either side. Pieces then
#: have about seven words, and a passage of 50 holds three whole ones nearly always.
REACH = 3

_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _piece_starts(data: np.ndarray, ends: np.ndarray, keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words start a piece. A piece ends after a word whose place is better
    than all within ``REACH``: sentence ends first, then low hashes of a word and the
    next. Equal places end none, so a text that repeats one word is one piece."""
    new_text = np.diff(owner, prepend=-1) != 0
    following = np.where(np.append(new_text[1:], True), np.uint64(0), np.append(keys[1:], np.uint64(0)))
    place = (keys ^ (following * _MIX)) * _MIX >> np.uint64(1)
    last = data[ends - 1]
    last = np.where(np.isin(last, list(b"\"')]")), data[np.maximum(ends - 2, 0)], last)
    place = np.where(np.isin(last, list(b".!?")), place >> np.uint64(1), place | np.uint64(1 << 63))
    stops = np.ones(len(keys), dtype=bool)
    for k in range(1, REACH + 1):
        apart = owner[k:] != owner[:-k]
        stops[:-k] &= apart | (place[:-k] < place[k:])
        stops[k:] &= apart | (place[k:] < place[:-k])
    return new_text | np.append(False, stops[:-1])


def find_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the hash and the span of each window of pieces and of lines. A span
    holds the window's first byte in its upper half and the byte after it in the lower."""
    data, rows = joined_bytes(texts)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.searchsorted(rows, starts, side="right") - 1
    keys = RollingHash(data.astype(np.uint64) + np.uint64(1)).spans(starts, ends)
    words = RollingHash(keys)

    pieces = np.flatnonzero(_piece_starts(data, ends, keys, owner))
    lines = np.unique(np.searchsorted(starts, np.append(0, np.flatnonzero(data == 0x0A) + 1)))
    lines = lines[lines < len(starts)]
    found = []
    for first in (pieces, lines):
        after = np.append(first[1:], len(starts))
        a, b = first[: max(0, len(first) - WINDOW + 1)], after[WINDOW - 1 :]
        k = np.flatnonzero(owner[a] == owner[b - 1])
        # Lines are hashed one by one first: where they break counts for them.
        hashes = words.spans(a[k], b[k]) if first is pieces else RollingHash(words.spans(first, after)).spans(k, k + WINDOW)
        found.append((a[k], b[k], hashes))
    a, b, hashes = (np.concatenate(x) for x in zip(*found))
    row = owner[a]
    return row, hashes.view(np.int64), (starts[a] - rows[row] << 32) | (ends[b - 1] - rows[row])


def passage_windows(docs: DataFrame) -> DataFrame:
    """doc_id, hash and span of each window of ``docs`` (doc_id, text)."""
    schema = StructType([docs.schema["doc_id"], StructField("hash", LongType()), StructField("span", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=MEASURE_BYTES)):
            row, hashes, spans = find_windows(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(hashes), pa.array(spans)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each document with such passages: doc_id and the spans that repeat an
    earlier passage."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "windows")
    # Few windows occur twice, so only those are written; finding them again takes less than keeping all.
    windows = passage_windows(docs)
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    windows.join(twice, "hash", "left_semi").write.parquet(folder)
    windows = spark.read.parquet(folder)
    first = windows.groupBy("hash").agg(F.min(F.struct("doc_id", "span")).alias("first"))
    # In its own document, the first occurrence keeps the words it shares with a later one.
    start, end = F.shiftright("span", 32), F.col("span").bitwiseAND(0xFFFFFFFF)
    kept_to = F.when(F.col("first.doc_id").eqNullSafe(F.col("doc_id")), F.col("first.span").bitwiseAND(0xFFFFFFFF)).otherwise(F.lit(0))
    span = F.shiftleft(F.greatest(start, kept_to), 32).bitwiseOR(end)
    return (
        windows.join(first, "hash")
        .where(end > kept_to)
        .groupBy("doc_id")
        .agg(F.collect_set(span).alias("spans"))
    )


def cut_spans(text: str, spans: np.ndarray) -> tuple[str, int]:
    """``text`` without the words that start in one of ``spans``, and how many of its
    lines lost words. Of the white space on both sides of a cut, one side stays: the
    one with more line feeds."""
    data = text.encode()
    codes = np.frombuffer(data, np.uint8)
    starts, ends = word_spans(codes)
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, np.searchsorted(starts, spans >> 32), 1)
    np.subtract.at(edges, np.searchsorted(starts, spans & 0xFFFFFFFF), 1)
    gone = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, at = [], 0
    for first, after in zip(turns[::2], turns[1::2]):
        left, right = ends[first - 1] if first else 0, starts[after] if after < len(starts) else len(data)
        if after < len(starts) and (first == 0 or data.count(b"\n", left, starts[first]) > data.count(b"\n", ends[after - 1], right)):
            kept.append(data[at : starts[first]])
            at = right
        else:
            kept.append(data[at:left])
            at = ends[after - 1]
    lines = np.searchsorted(np.flatnonzero(codes == 0x0A), starts[gone])
    return b"".join([*kept, data[at:]]).decode(), len(np.unique(lines))


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("cut_lines", IntegerType())]))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    done = [
        (None, 0) if text is None or own is None else cut_spans(text.as_py(), own.values.to_numpy())
        for text, own in ((t if t.is_valid else None, s if s.is_valid else None) for t, s in zip(texts, spans))
    ]
    return pa.StructArray.from_arrays(
        [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())], names=["text", "cut_lines"]
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from the text.

    Adds ``cut_lines`` (how many lines lost words), replacing a column of that name;
    all other columns stay. Rows that share a doc_id count as one document. Null
    texts, texts of fewer than three pieces and lines, and rows without a doc_id
    stay as they are. The first occurrence of every passage stays. A cut begins and
    ends where a piece does, so a few words of a copied passage can stay at its edges.
    """
    docs = docs.drop("cut_lines")
    spans = repeated_spans(docs.where("doc_id is not null").select("doc_id", "text")).withColumnRenamed("spans", "_cut_spans")
    rows = docs.join(spans, "doc_id", "left")
    # Only texts to be cut go to Python.
    rows = rows.withColumn("_cut", _without(F.when(F.col("_cut_spans").isNotNull(), F.col("text")), F.col("_cut_spans")))
    text = F.when(F.col("_cut_spans").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    return rows.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], F.col("_cut.cut_lines").alias("cut_lines"))
