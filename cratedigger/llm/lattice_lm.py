"""A language model over subword lattices, trained on a corpus's own counts.

An existing subword vocabulary cuts a word in many ways. The model gives each
piece a probability, starting from the scores that the vocabulary comes with and
learning from the corpus, and a word the sum over all its segmentations: a
forward recursion in log space over the word's bytes. A word that the training
texts hold also is a piece of its own. A document's probability is that of its
words and its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cratedigger.llm.arrow_text import slices, split_words
from cratedigger.sources.storage import cut_lineage

#: So many of the most frequent words are scored where the texts are; the others
#: meet their scores in a join. It bounds what each task is sent.
HEAD_WORDS = 65_536
#: How many observations the vocabulary's own scores count as.
PRIOR = 10_000.0
#: Byte cells of a word matrix that are worked on at once.
CELLS = 1 << 18

_BASE = np.uint64(0x100000001B3)


def lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


class PieceLattice:
    """Probabilities of subword pieces, and of words by all their segmentations.

    Pieces are byte strings; one that starts a word begins with a space. Their
    probabilities sum to 1, and so do those of all words: a word ends where the
    next piece starts with a space.
    """

    def __init__(self, model: bytes, counts: dict[int, float] | None = None):
        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        as_bytes = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        usable = [i for i, b in enumerate(as_bytes) if b and b" " not in b[1:] and not self.processor.is_control(i) and not self.processor.is_unknown(i)]
        # The scores are negative ranks; pieces of a vocabulary follow about Zipf's law.
        prior = np.array([1.0 / (10.0 - min(self.processor.get_score(i), 0.0)) for i in usable])
        weight = PRIOR * prior / prior.sum() + np.array([(counts or {}).get(i, 0.0) for i in usable])
        # One byte string may be a byte piece and a character: their weights add up.
        total: dict[bytes, float] = {}
        for i, w in zip(usable, weight):
            total[as_bytes[i]] = total.get(as_bytes[i], 0.0) + w
        # By length in bytes: hashes in order, and the log probability of each.
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted(set(map(len, total))):
            own = sorted((self._hash(b), w) for b, w in total.items() if len(b) == length)
            self.tables[length] = np.array([h for h, _ in own], dtype=np.uint64), np.log(np.array([w for _, w in own]) / weight.sum())

    @staticmethod
    def _hash(data: bytes) -> int:
        h = 0
        for b in data:
            h = (h * int(_BASE) + b + 1) & 0xFFFFFFFFFFFFFFFF
        return h

    def _forward(self, words: np.ndarray) -> np.ndarray:
        """Log probability of words of one length, a row of bytes each."""
        n, length = words.shape
        alpha = np.full((length + 1, n), -np.inf)
        alpha[0] = 0.0
        sums = np.zeros((length + 1, n), dtype=np.uint64)
        for t in range(length):
            sums[t + 1] = sums[t] * _BASE + words[:, t] + np.uint64(1)
        powers = {m: np.uint64(pow(int(_BASE), m, 1 << 64)) for m in self.tables}
        for t in range(1, length + 1):
            paths = []
            for m, (keys, log_p) in self.tables.items():
                if m > t:
                    break
                key = sums[t] - sums[t - m] * powers[m]
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == key)
                path = np.full(n, -np.inf)
                path[hit] = alpha[t - m][hit] + log_p[at[hit]]
                paths.append(path)
            paths = np.stack(paths)
            top = paths.max(axis=0)
            alpha[t] = top + np.log(np.exp(paths - top).sum(axis=0))
        return alpha[length]

    def log_words(self, words: pa.Array) -> np.ndarray:
        """Natural log probability of each word, summed over its segmentations."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
        out = np.empty(len(words))
        order = np.argsort(sizes, kind="stable")
        edges = np.flatnonzero(np.diff(sizes[order])) + 1
        for group in np.split(order, edges) if len(order) else []:
            length = int(sizes[group[0]]) + 1
            step = max(1, CELLS // length)
            for rows in (group[i : i + step] for i in range(0, len(group), step)):
                data = b"".join(b" " + w.as_py().encode() for w in words.take(pa.array(rows)))
                out[rows] = self._forward(np.frombuffer(data, np.uint8).reshape(len(rows), length))
        return out


@dataclass(frozen=True)
class Totals:
    """What the training texts hold: documents, tokens (words and ends), distinct
    tokens, and words seen once."""

    docs: int
    tokens: int
    distinct: int
    once: int

    @property
    def new(self) -> float:
        """Chance of an unseen word, by Good and Turing: the share of words seen once."""
        return (self.once + 1) / (self.tokens + 2)

    def base(self, count: np.ndarray | int) -> np.ndarray:
        return np.log10((np.asarray(count) + 1) / (self.tokens + self.distinct + 1))


def _word_counts(docs: DataFrame) -> DataFrame:
    """word and how often the training texts hold it, for every word of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows, index, words = split_words(lower_ascii(batch.column("text")))
            learns = batch.column("learns").to_numpy(zero_copy_only=False)[rows]
            counts = np.bincount(index[learns.astype(bool)], minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(counts)], names=["word", "n"])

    return docs.select("text", "learns").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _piece_counts(lexicon: DataFrame, model: bytes) -> dict[int, float]:
    """In how many distinct training words each piece occurs, cut as the vocabulary
    would: new words are built like the many rare ones, not like the few that are
    frequent. There is one number per piece of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        total = np.zeros(processor.get_piece_size())
        for batch in batches:
            cut = processor.encode(batch.column("word").to_pylist(), num_threads=1)
            total += np.bincount(np.array([i for c in cut for i in c], dtype=np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    pieces = lexicon.where("n > 0").select("word").mapInArrow(run, "piece bigint, n double")
    return dict(pieces.groupBy("piece").agg(F.sum("n")).collect())


def _word_scores(lexicon: DataFrame, model: bytes, pieces: dict[int, float], totals: Totals) -> DataFrame:
    """word, n and log_p (log10) for every word of the lexicon."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model, pieces)
        for batch in batches:
            spelled = np.exp(lattice.log_words(batch.column("word")) + np.log(totals.new))
            with np.errstate(divide="ignore"):
                whole = (1 - totals.new) * batch.column("n").to_numpy() / max(totals.tokens, 1)
                log_p = np.log10(spelled + whole)
            deep = ~np.isfinite(log_p)  # longer words than a double can hold the chance of
            if deep.any():
                rest = batch.column("word").filter(pa.array(deep))
                log_p[deep] = (lattice.log_words(rest) + np.log(totals.new)) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(log_p)], names=["word", "n", "log_p"])

    return lexicon.select("word", "n").mapInArrow(run, "word string, n bigint, log_p double")


def _most_frequent(lexicon: DataFrame, most: int) -> DataFrame:
    """All words from some count up, as many as fit ``most``. A table of how many
    words have each count tells where to cut, so nothing is sorted."""
    by_count = Window.orderBy(F.desc("n"))
    sizes = lexicon.where("n > 0").groupBy("n").count().withColumn("so_far", F.sum("count").over(by_count))
    cut = sizes.where(F.col("so_far") <= most).agg(F.min("n")).first()[0]
    return lexicon.where(F.col("n") >= cut) if cut is not None else lexicon.limit(0)


def score_documents(docs: DataFrame, held_out: Column, model: bytes, head_words: int = HEAD_WORDS) -> DataFrame:
    """Score all whole texts with a model trained on those that aren't held out.

    ``model`` holds the bytes of a sentencepiece vocabulary. Words are runs
    between white space with A-Z lower-cased, and each text has an end as its last
    token. Returns doc_id, held_out, n_tokens, n_known (tokens that the training
    texts hold), train_tokens, base_score (log10 probability by smoothed word
    counts) and score (log10 probability by this model). One row per input row,
    repeated rows included; a null or empty text has its end alone. Other columns
    of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    docs = docs.withColumn("learns", ~F.col("held_out"))
    counts = cut_lineage(_word_counts(docs))
    n_docs = docs.where("learns").count()
    words, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    totals = Totals(n_docs, words + n_docs, distinct + (n_docs > 0), once)
    lexicon = cut_lineage(_word_scores(counts, model, _piece_counts(counts, model), totals))
    top = _most_frequent(lexicon, head_words).toArrow()
    head = {c: top.column(c).combine_chunks() for c in ("word", "n", "log_p")}
    end_log_p = float(np.log10((1 - totals.new) * max(n_docs, 1) / max(totals.tokens, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a document: sums over its end and head words on the first row,
        and one row for each other word."""
        head_n, head_p = head["n"].to_numpy(), head["log_p"].to_numpy()
        head_base, row0 = totals.base(head_n), TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices(whole)):
            n = batch.num_rows
            rows, index, words = split_words(lower_ascii(batch.column("text")))
            place = pc.fill_null(pc.index_in(words, value_set=head["word"]), -1).to_numpy(zero_copy_only=False)
            at = place[index]
            near, far = at >= 0, at < 0
            total = lambda values: np.bincount(rows[near], weights=values[at[near]], minlength=n)
            sums = [total(head_n > 0) + (n_docs > 0), total(head_base) + totals.base(n_docs), total(head_p) + end_log_p]
            pairs, times = np.unique(rows[far] * len(words) + index[far], return_counts=True)
            owner, word = np.divmod(pairs, max(len(words), 1))
            # A document's own row has no word; a text that is no word keeps such rows apart in the join.
            ids = row0 + np.arange(n)
            own = pa.array([f" {i}" for i in ids.tolist()], pa.string())
            blank = np.zeros(len(pairs))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids, ids[owner]])),
                    pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(pairs), pa.int64())]),
                    pa.concat_arrays([batch.column("held_out"), pa.nulls(len(pairs), pa.bool_())]),
                    pa.concat_arrays([own, words.take(pa.array(word))]),
                    pa.array(np.concatenate([np.bincount(rows, minlength=n) + 1, times])),
                    *(pa.array(np.concatenate([s, blank])) for s in sums),
                ],
                names=names,
            )
            row0 += n

    names = ["row", "doc_id", "held_out", "word", "times", "known", "base", "log_p"]
    parts = docs.mapInArrow(run, "row bigint, doc_id bigint, held_out boolean, word string, times bigint, known double, base double, log_p double")
    tail = lexicon.select("word", F.col("n").alias("w_n"), F.col("log_p").alias("w_log_p"))
    own, times = F.col("held_out").isNotNull(), F.col("times")
    word_base = F.log10((F.col("w_n") + 1) / F.lit(float(totals.tokens + totals.distinct + 1)))
    return (
        parts.join(tail, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum(F.when(own, times)).alias("n_tokens"),
            F.sum(F.when(own, F.col("known")).otherwise(F.when(F.col("w_n") > 0, times).otherwise(0))).cast("bigint").alias("n_known"),
            F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
            F.sum(F.when(own, F.col("base")).otherwise(times * word_base)).alias("base_score"),
            F.sum(F.when(own, F.col("log_p")).otherwise(times * F.col("w_log_p"))).alias("score"),
        )
        .drop("row")
    )
