"""Token ids of a corpus in compact files: canonical Huffman codes in blocks.

Ids are counted over the whole corpus, and frequent ones get short codes of at
most ``MAX_BITS`` bits. The code lengths alone fix the codes. A file's rows are
blocks of whole documents, in order of doc_id, that are read independently. A
block keeps the bit offset of every ``STRIDE``-th id, so all these runs are
decoded side by side with one table lookup per id.

The files are Parquet, so any store that Spark reaches can hold them, and a lost
task leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.arrow_text import slices
from cratedigger.llm.bpe import word_bpe
from cratedigger.sources.storage import new_run_dir

MAX_BITS = 20
STRIDE = 256
#: Ids in a block, about. A longer document makes a larger block of its own.
BLOCK_IDS = 1 << 20
END_ID = 1


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur: the best prefix code
    with no code over ``max_bits``, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    # Each level merges the ids with pairs of the level before; True marks an id.
    is_id, items = [np.ones(len(weights), dtype=bool)], weights
    for _ in range(max_bits - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        items = both[by_weight]
        is_id.append(by_weight < len(weights))
    take, depth = 2 * len(weights) - 2, np.zeros(len(weights), dtype=np.uint8)
    for level in reversed(is_id):
        ids = int(level[:take].sum())
        depth[:ids] += 1
        take = 2 * (take - ids)
    lengths[order] = depth
    return lengths


class HuffmanCode:
    """The canonical code with given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(int(lengths.max(initial=0)), 1)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.left_shift(1, self.bits - self.lengths[order])
        left_aligned = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = left_aligned >> (self.bits - self.lengths[order])
        # Any ``bits`` bits of a stream start with exactly one code.
        self.table = np.repeat(order, room).astype(np.uint32)
        self.table = np.concatenate([self.table, np.zeros((1 << self.bits) - len(self.table), np.uint32)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed codes, and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        size = self.lengths[ids]
        ends = np.cumsum(size)
        at = ends - size
        word, free = at >> 6, 64 - (at & 63) - size
        codes = self.codes[ids]
        over = np.flatnonzero(free < 0)  # codes that run on into the next word
        shifted = codes << np.maximum(free, 0).astype(np.uint64)
        shifted[over] = codes[over] >> (-free[over]).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(int(ends[-1] >> 6) + 1, dtype=np.uint64)
        packed[word[first]] = np.bitwise_or.reduceat(shifted, first)
        packed[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return packed.astype(">u8").tobytes()[: int(ends[-1] + 7) >> 3], at[::STRIDE]

    def decode(self, data: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids, all runs between checkpoints at once."""
        raw = np.frombuffer(data + bytes(4 * STRIDE), np.uint8).astype(np.uint32)
        windows = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, out = offsets.astype(np.int64), np.empty((STRIDE, len(offsets)), dtype=np.uint32)
        for k in range(STRIDE):
            shift = (32 - self.bits - (at & 7)).astype(np.uint32)
            ids = self.table[(windows[np.minimum(at >> 3, len(windows) - 1)] >> shift) & np.uint32((1 << self.bits) - 1)]
            out[k] = ids
            at = at + self.lengths[ids]
        return out.T.ravel()[:n]


def _encoded(docs: DataFrame, spec: str) -> DataFrame:
    """Blocks of ids in order of doc_id: the range partition, how many ids lie
    before the block in it, the documents' ids and lengths, and the token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = word_bpe(spec), TaskContext.get().partitionId(), 0
        kind = "<u2" if len(coder.ends_word) <= 1 << 16 else "<u4"
        for batch in (s for whole in batches for s in slices(whole)):
            ids = coder.encode(batch.column("text").to_pylist())
            block = (np.cumsum(ids.lengths + 1) - 1) // BLOCK_IDS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                lengths = ids.lengths[a:b]
                flat = np.insert(ids.flat[ids.starts[a] : ids.starts[b]], np.cumsum(lengths), END_ID)
                columns = [[part], [before], [batch.column("doc_id")[a:b].to_pylist()], [lengths + 1], [flat.astype(kind).tobytes()], [int(kind[-1])]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
                before += len(flat)

    names = ["part", "before", "doc_ids", "n_tokens", "ids", "width"]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int32()]
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part int, before bigint, doc_ids array<bigint>, n_tokens array<bigint>, ids binary, width int")


def write_token_files(docs: DataFrame, spec: str, path: str) -> None:
    """Encode every whole text, end each with id 1, and write all ids to ``path``
    in order of doc_id (nulls first, equal ids by text). ``spec`` is the text of a
    tokenizers file. A null or empty text has the end id alone."""
    spark = docs.sparkSession
    scratch = new_run_dir(spark, "token-ids")
    _encoded(docs, spec).write.option("compression", "zstd").parquet(scratch)
    encoded = spark.read.parquet(scratch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids, width in zip(batch.column("ids"), batch.column("width").to_pylist()):
                new = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=len(seen))
                new[: len(seen)] += seen
                seen = new
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["id", "n"])

    # One row per id of the vocabulary, and one per range partition, reach this process.
    found = encoded.select("ids", "width").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max() if len(found) else END_ID) + 1, dtype=np.int64)
    counts[found["id"]] = found["n"]
    lengths = code_lengths(counts, max(MAX_BITS, int(np.count_nonzero(counts)).bit_length()))
    sizes = encoded.select("part", (F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("end"))
    parts = sizes.groupBy("part").agg(F.max("end").alias("end")).orderBy("part").toPandas()
    first = dict(zip(parts["part"], np.cumsum(parts["end"]) - parts["end"]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), f"<u{row.column('width')[0].as_py()}")
                bits, offsets = code.encode(ids)
                start = int(first[row.column("part")[0].as_py()]) + row.column("before")[0].as_py()
                columns = [pa.array([start]), row.column("doc_ids"), row.column("n_tokens"), pa.array([bits], pa.binary()), pa.array([offsets.astype("<u8").tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["start", "doc_ids", "n_tokens", "bits", "offsets"])

    blocks = encoded.mapInArrow(pack, "start bigint, doc_ids array<bigint>, n_tokens array<bigint>, bits binary, offsets binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    codes = [(i, int(n)) for i, n in enumerate(lengths.tolist()) if n]
    spark.createDataFrame(codes, "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it),
    n_tokens with the end id, and ids_crc32, the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers; with ``with_ids`` also the ids."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max() if len(codes) else 0) + 1, dtype=np.uint8)
    lengths[codes["id"]] = codes["bits"]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids array<bigint>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = code.decode(row["bits"], np.frombuffer(row["offsets"], "<u8"), int(ends[-1])).astype("<u4")
                own = [ids[a:b] for a, b in zip(ends - sizes, ends)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in own], pa.int64())]
                columns += [pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, schema)
