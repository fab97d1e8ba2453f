"""Quality rules on repetition: how much of a text lies in repeated word runs
and repeated lines, and how much of it is stammer or symbols.

All texts of an Arrow slice are measured together in numpy. Prefix sums of a
polynomial hash give the hash of any word, line or run of words by one
subtraction, so each length of run costs one pass over the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cratedigger.llm.arrow_text import joined_bytes, slices, word_spans

#: Bytes measured at once: some 15 arrays of 8 bytes per character are held for them.
MEASURE_BYTES = 1 << 20

#: Largest share of a text's word characters that may lie in repeated runs of so
#: many words (first occurrence included), and in repeated lines.
#: Short runs find phrases that come back between other words; measured in
#: characters, runs of long words weigh more.
RUN_LIMITS: Mapping[int, float] = {2: 0.35, 3: 0.28, 5: 0.25, 10: 0.20}
LINE_LIMIT = 0.30
#: Largest share of words that may equal the word before them.
STAMMER_LIMIT = 0.20
#: Most symbols per word character.
SYMBOL_LIMIT = 0.10

MIN_WORDS = 10
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of spans of a sequence, equal for equal spans wherever they lie."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(int(_BASE), n)[:n], dtype=np.uint64)])
        self.undo = _powers(pow(int(_BASE), -1, 2**64), n)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.undo[starts]
        h = (h ^ (h >> np.uint64(31))) * _MIX
        return h ^ (h >> np.uint64(29))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; a null text counts as empty. ``run_chars_<n>`` and
    ``line_chars`` are the word characters in repeated runs of n words and in
    repeated lines, first occurrences included."""
    data, rows = joined_bytes(texts)
    n_rows = len(texts)
    starts, ends = word_spans(data)
    owner = np.searchsorted(rows, starts, side="right") - 1
    # Code points before each byte: all bytes but UTF-8 continuations count.
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    chars = points[ends] - points[starts]
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data], dtype=np.int64)])
    total = lambda of, weights: np.bincount(of, weights=weights, minlength=n_rows).astype(np.int64)
    out = {"n_words": np.bincount(owner, minlength=n_rows), "word_chars": total(owner, chars), "n_symbols": symbols[rows[1:]] - symbols[rows[:-1]]}

    bytes_hash = RollingHash(_BYTE_VALUE[data])
    salt = (np.arange(n_rows, dtype=np.uint64) + np.uint64(1)) * _MIX  # texts are measured apart
    line_ends = np.flatnonzero(data == 0x0A)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    first_word, next_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = next_word > first_word
    line_starts, line_ends, first_word, next_word = (x[filled] for x in (line_starts, line_ends, first_word, next_word))
    line_owner = owner[first_word]
    keys = bytes_hash.spans(line_starts, line_ends) ^ salt[line_owner]
    again = repeated(keys)
    where = np.flatnonzero(again)
    _, firsts = np.unique(keys[where], return_index=True)
    later = again.copy()
    later[where[firsts]] = False
    out["n_dup_lines"] = np.bincount(line_owner[later], minlength=n_rows)
    so_far = np.concatenate([[0], np.cumsum(chars)])
    out["line_chars"] = total(line_owner[again], (so_far[next_word] - so_far[first_word])[again])

    word_keys = bytes_hash.spans(starts, ends)
    same = np.flatnonzero((word_keys[1:] == word_keys[:-1]) & (owner[1:] == owner[:-1])) + 1
    out["stammer_words"] = np.bincount(owner[same], minlength=n_rows)
    words_hash = RollingHash(word_keys)
    for n in RUN_LIMITS:
        begin = np.arange(max(0, len(starts) - n + 1))
        begin = begin[owner[begin] == owner[begin + n - 1]]
        begin = begin[repeated(words_hash.spans(begin, begin + n) ^ salt[owner[begin]])]
        edges = np.zeros(len(starts) + 1, dtype=np.int64)
        edges[begin] += 1
        np.subtract.at(edges, begin + n, 1)
        covered = np.cumsum(edges)[:-1] > 0
        out[f"run_words_{n}"] = np.bincount(owner[covered], minlength=n_rows)
        out[f"run_chars_{n}"] = total(owner[covered], chars[covered])
    return out


def judge(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``measure`` with the verdicts ``base_failed`` and ``kept``."""
    m = measure(texts)
    m["base_failed"] = (m["n_words"] < MIN_WORDS) | (100 * m["run_words_5"] > 20 * m["n_words"])
    over = m["line_chars"] > LINE_LIMIT * m["word_chars"]
    over |= m["stammer_words"] > STAMMER_LIMIT * m["n_words"]
    over |= m["n_symbols"] > SYMBOL_LIMIT * m["word_chars"]
    for n, limit in RUN_LIMITS.items():
        over |= m[f"run_chars_{n}"] > limit * m["word_chars"]
    m["kept"] = ~m["base_failed"] & ~over
    return m


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measure every text and say which ones the rules keep.

    Returns doc_id with the counts, ``base_failed`` (fewer than 10 words, or more
    than a fifth of the words in repeated runs of five) and ``kept`` (not failed
    and under every limit of this module). One row per
    input row; a null, empty or blank text has no words and fails. Other columns
    of ``docs`` are not read.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "line_chars", "stammer_words"]
    counts += [f"run_{what}_{n}" for n in RUN_LIMITS for what in ("words", "chars")]
    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in counts), "base_failed boolean", "kept boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=MEASURE_BYTES)):
            m = judge(batch.column("text"))
            values = [pa.array(m[c].astype(np.int64)) for c in counts] + [pa.array(m[c]) for c in ("base_failed", "kept")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], names=["doc_id", *counts, "base_failed", "kept"])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, schema)


@F.arrow_udf(BooleanType())
def _keeps(texts: pa.Array) -> pa.Array:
    column = pa.RecordBatch.from_arrays([texts], names=["text"])
    verdicts = [judge(part.column("text"))["kept"] for part in slices(column, limit=MEASURE_BYTES)]
    return pa.array(np.concatenate(verdicts) if verdicts else np.zeros(0, bool))


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, all columns unchanged. Rows with a
    null, empty or blank text go. Only texts are sent to Python, and only verdicts
    come back."""
    return docs.where(_keeps("text"))
