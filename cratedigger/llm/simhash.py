"""Near-duplicate documents by SimHash, with pivot distance tables.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles. Two fingerprints that differ in few bits agree in whole parts: with 4
differing bits and 6 parts, at least 2 parts are equal. Fingerprints that share
such parts meet in one bucket. There a table of Hamming distances to reference
fingerprints (pivots) discards most pairs, since the distances of two
fingerprints to any pivot differ by no more than the fingerprints do, and only
the survivors are compared. A bucket yields links that span its groups, never
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cratedigger.operators.graph import connected_components
from cratedigger.sources.storage import cut_lineage

SEED = 42
#: Reference fingerprints: random, so their distances carry independent evidence.
PIVOTS = np.random.default_rng(3).integers(0, 2**64, 16, dtype=np.uint64)
#: Buckets of more fingerprints than this are split by more, smaller parts.
BUCKET_ROWS = 20_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: A-Z lower-cased, words between white space, joined
    in runs of ``shingle``. Zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    runs = [whole[a:b] for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(runs))
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(runs), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"])

    ids = docs["doc_id"].cast("bigint").alias("doc_id")
    return docs.select(ids, docs["text"]).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _part_keys(parts: int, max_bits: int) -> Column:
    """For each choice of parts that two linked fingerprints may share: the
    choice's number and the bits of those parts."""
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, parts - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` points from a member towards its group's first."""

    def top(x: np.ndarray) -> np.ndarray:
        x = root[x]
        while (root[x] != x).any():
            x = root[x]
        return x

    a, b = top(a), top(b)
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        a, b = top(a), top(b)


def bucket_links(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal keys, all fingerprints that a
    chain of pairs with ``max_bits`` differing bits or fewer connects. Gives the
    row of each linked fingerprint and the row of the first in its group."""
    table = np.stack([np.bitwise_count(marks ^ p) for p in PIVOTS]).astype(np.int8)
    root = np.arange(len(marks))
    left, step = root[:-1], 1
    while len(left := left[keys[left] == keys[np.minimum(left + step, len(keys) - 1)]]):
        a, b = left, left + step
        for pivot in table:
            near = np.abs(pivot[a] - pivot[b]) <= max_bits
            a, b = a[near], b[near]
        close = np.bitwise_count(marks[a] ^ marks[b]) <= max_bits
        _union(root, a[close], b[close])
        step += 1
        left = left[left + step < len(keys)]
    while (root[root] != root).any():
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def _links_in_buckets(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links between the nodes of ``rows`` (key, fingerprint, node) that share a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            choice, bits, marks, nodes = (table.column(c).to_numpy() for c in ("choice", "bits", "fingerprint", "node"))
            new = np.concatenate([[True], (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])])
            a, b = bucket_links(np.cumsum(new), marks.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["src", "dst"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows come sorted by key: hold back the last bucket, which may go on.
            choice, bits = batch.column("choice").to_numpy(), batch.column("bits").to_numpy()
            same = (choice == choice[-1]) & (bits == bits[-1])
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if held and (cut or (held[-1].column("choice")[-1].as_py(), held[-1].column("bits")[-1].as_py()) != (choice[0], bits[0])):
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield links(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return (
        rows.select("choice", "bits", "fingerprint", "node")
        .repartition("choice", "bits")
        .sortWithinPartitions("choice", "bits")
        .mapInArrow(run, "src bigint, dst bigint")
    )


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (fingerprint, node), enough to connect
    every group. Too large buckets go on to a finer choice of parts, where the
    same pairs meet again in smaller buckets."""
    found, parts = None, max_bits + 2
    while True:
        rows = marks.select("fingerprint", "node", F.explode(_part_keys(parts, max_bits)).alias("k")).select("fingerprint", "node", "k.*")
        sizes = cut_lineage(rows.groupBy("choice", "bits").count().where(F.col("count") > BUCKET_ROWS).drop("count"))
        last = parts >= max_bits + 6 or sizes.isEmpty()
        if not last:
            large = rows.join(sizes, ["choice", "bits"], "left_semi")
            rows = rows.join(sizes, ["choice", "bits"], "left_anti")
        links = _links_in_buckets(rows, max_bits)
        found = links if found is None else found.unionByName(links)
        if last:
            return found.distinct()
        marks, parts = large.select("fingerprint", "node").distinct(), parts + 2


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of near pairs.

    Returns doc_id, fingerprint (16 lower-case hexadecimal digits) and
    component_id, the smallest doc_id of the group. One row per input row,
    repeated rows included. A null, empty or blank text has the fingerprint zero
    and is linked like any other. Rows without a doc_id join the group of equal
    fingerprints; a group without any doc_id has a null component_id. Other
    columns of ``docs`` are not read.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(distinct.where("node is not null"), max_bits))
    labels = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest
    doc_id, all columns unchanged. Rows without a doc_id stay."""
    groups = simhash_groups(docs, shingle, max_bits)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
