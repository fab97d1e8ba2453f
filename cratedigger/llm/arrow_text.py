"""Helpers for operators that work on whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that an operator works on at once; a longer text goes alone.
SLICE_BYTES = 8 << 20


def text_bytes(texts: pa.Array) -> np.ndarray:
    """Length in bytes of each text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes."""
    if batch.num_rows == 0:
        return
    part = np.cumsum(text_bytes(batch.column(column))) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a line feed, and where each
    starts (with the end of the last). A null text counts as empty."""
    starts = np.concatenate([[0], np.cumsum(text_bytes(texts) + 1)])
    lines = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n") if len(texts) else texts
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    return data[: starts[-1]], starts


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that aren't white space."""
    edges = np.flatnonzero(np.diff(IS_SPACE[data].view(np.int8), prepend=1, append=1))
    return edges[::2], edges[1::2]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between white space: the row of each word, its index in the
    distinct words, and the distinct words. A null text has no words."""
    data, rows = joined_bytes(texts)
    starts, ends = word_spans(data)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~IS_SPACE[data]]))
    words = flat.dictionary_encode()
    return np.searchsorted(rows, starts, side="right") - 1, words.indices.to_numpy(), words.dictionary
