"""BPE encoding and decoding of whole texts, equal to the tokenizer's own result.

A long text is halved again and again. The pieces are encoded side by side, and
neighbours are then joined up the tree: a window around the join is encoded
anew and grows until it agrees with both sides on a token left and right of the
cut. Two neighbouring BPE tokens stand together in the encoding of a text if
they do so in any encoding of text around them, so such agreement makes the
joined ids equal to those of the whole text.

Within a batch each distinct word is encoded once. That is exact for tokenizers
that drop white space and never merge across it, which ``WordBpe`` checks.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cratedigger.llm.arrow_text import slices, split_words

#: Texts of more characters than this are halved.
PIECE_CHARS = 16_384
#: Bytes of text encoded and decoded at once; ids and the library's notes on them take many times that.
TEXT_BYTES = 2 << 20
#: Threads that encode the pieces of a task side by side. Tasks share the machine.
THREADS = 2
#: Characters on each side of a join that are encoded anew at first.
WINDOW_CHARS = 64

#: Latin letters, then any ASCII punctuation other than the apostrophe. The
#: tokenizer always splits between the two. İ is left out: its lower case ends in
#: a mark that would join the punctuation.
_LETTERS_THEN_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
#: Lower-case Latin letters: one word to the tokenizer, whatever stands around.
_PLAIN = "^[a-zß-öø-ÿ]+$"
#: Distinct plain words whose ids a worker keeps, at most.
MEMORY_WORDS = 400_000
#: So many plain words are encoded as one text.
_RUN = 512


class Ragged:
    """Rows of ids of different lengths, kept flat."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.flat, self.lengths = flat, np.asarray(lengths, dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    def __getitem__(self, i: int) -> np.ndarray:
        return self.flat[self.starts[i] : self.starts[i + 1]]

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, rows: np.ndarray) -> Ragged:
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + lengths, lengths)
        return Ragged(self.flat[at], lengths)

    @classmethod
    def of(cls, rows: Sequence[Sequence[int]]) -> Ragged:
        lengths = [len(r) for r in rows]
        return cls(np.fromiter(chain.from_iterable(rows), np.uint32, sum(lengths)), lengths)


def shared_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many ids two sequences share from the start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


class WordBpe:
    """Encodes and decodes with a tokenizers file that drops white space.

    ``spec`` is the file's JSON text, so that it travels to the tasks with the
    function instead of as a path that they would have to reach.
    """

    def __init__(self, spec: str, piece_chars: int = PIECE_CHARS):
        # Read when the library starts its threads: each one holds memory of its own.
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words of plain letters need no normalizing and no search for word limits. Both
        # tokenizers share one vocabulary in memory.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.piece_chars = piece_chars
        self.window_chars = max([WINDOW_CHARS, *(2 * len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.known, self.known_ids = pa.array([], pa.string()), Ragged(np.zeros(0, np.uint32), np.zeros(0, np.int64))
        probe = self.tokenizer.encode("a b", add_special_tokens=False).ids
        alone = [i for w in ("a", "b") for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        if probe != alone:
            raise ValueError("this tokenizer keeps white space; words can't be encoded one by one")
        if not self.ends_word[alone].all():
            raise ValueError("this tokenizer doesn't mark the ends of words")

    def _library(self, texts: list[str]) -> Ragged:
        return Ragged.of([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _plain(self, words: pa.Array) -> Ragged:
        """Ids of distinct plain words: encoded in runs, told apart by the ids that
        end a word, and remembered for the texts to come."""
        at = pc.index_in(words, value_set=self.known)
        new = words.filter(pc.is_null(at))
        listed = new.to_pylist()
        encoded = self.plain.encode_batch_fast([" ".join(listed[i : i + _RUN]) for i in range(0, len(listed), _RUN)], add_special_tokens=False)
        flat = np.concatenate([self.known_ids.flat, *(np.array(e.ids, dtype=np.uint32) for e in encoded)])
        ids = Ragged(flat, np.diff(np.flatnonzero(self.ends_word[flat]) + 1, prepend=0))
        where = at.fill_null(-1).to_numpy().copy()
        where[where < 0] = len(self.known) + np.arange(len(new))
        if len(ids) <= MEMORY_WORDS:
            self.known, self.known_ids = pa.concat_arrays([self.known, new]), ids
        return ids.take(where)

    def _distinct(self, words: pa.Array) -> Ragged:
        """Ids of words, each distinct one encoded once."""
        words = words.dictionary_encode()
        plain = pc.match_substring_regex(words.dictionary, _PLAIN)
        ids, rest = self._plain(words.dictionary.filter(plain)), self._library(words.dictionary.filter(pc.invert(plain)).to_pylist())
        both = Ragged(np.concatenate([ids.flat, rest.flat]), np.concatenate([ids.lengths, rest.lengths]))
        is_plain = plain.to_numpy(zero_copy_only=False)
        at = np.where(is_plain, np.cumsum(is_plain) - 1, len(ids) + np.cumsum(~is_plain) - 1)
        return both.take(at[words.indices.to_numpy()])

    def _words(self, words: pa.Array) -> Ragged:
        """Ids of distinct words; letters and the marks after them go apart,
        which leaves far fewer distinct strings to encode."""
        parts = pc.extract_regex(words, _LETTERS_THEN_MARKS)
        simple = pc.is_valid(parts)
        letters, marks = (pc.struct_field(parts.filter(simple), i) for i in (0, 1))
        # The empty string at the end stands for the marks of all other words.
        pool = [pc.ascii_lower(letters), words.filter(pc.invert(simple)), marks, pa.array([""])]
        ids = self._distinct(pa.concat_arrays(pool))
        is_simple = simple.to_numpy(zero_copy_only=False)
        nth, n = np.cumsum(is_simple) - 1, len(letters)
        first = np.where(is_simple, nth, n + np.cumsum(~is_simple) - 1)
        second = np.where(is_simple, len(words) + nth, len(words) + n)
        both = ids.take(np.stack([first, second], axis=1).ravel())
        return Ragged(both.flat, both.lengths.reshape(-1, 2).sum(axis=1))

    def _pieces(self, texts: list[str]) -> Ragged:
        """Ids of texts that are short enough to be encoded at once."""
        rows, index, words = split_words(pa.array(texts, pa.string()))
        by_word = self._words(words).take(index)
        lengths = np.bincount(rows, weights=by_word.lengths, minlength=len(texts)).astype(np.int64)
        return Ragged(by_word.flat, lengths)

    def _join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """Ids of two neighbouring texts together, from the ids of each."""
        (a, a_ids), (b, b_ids) = left, right
        size = self.window_chars
        while size < max(len(a), len(b)):
            before, after = a[-size:], b[:size]
            tail, head, window = self._library([before, after, before + after])
            # Counted from the cut outwards: ids shared by the side and its edge;
            # counted from the window's ends inwards: ids shared by edge and window.
            tail_side, tail_window = shared_run(tail[::-1], a_ids[::-1]), shared_run(tail, window)
            head_side, head_window = shared_run(head, b_ids), shared_run(head[::-1], window[::-1])
            if tail_side + tail_window > len(tail) and head_side + head_window > len(head) and tail_window + head_window <= len(window):
                i, j = len(tail) - tail_window, len(head) - head_window
                middle = window[tail_window : len(window) - head_window]
                return a + b, np.concatenate([a_ids[: len(a_ids) - i], middle, b_ids[j:]])
            size *= 2
        return a + b, self._library([a + b])[0]

    def encode(self, texts: Sequence[str | None]) -> Ragged:
        """Ids of each whole text; null counts as empty."""
        pieces: list[str] = []
        counts: list[int] = []
        for text in texts:
            own = [text or ""]
            while len(own[0]) > self.piece_chars:
                own = [half for t in own for half in (t[: len(t) // 2], t[len(t) // 2 :])]
            pieces += own
            counts.append(len(own))
        ids = self._pieces(pieces)
        if len(pieces) == len(counts):
            return ids
        out, at = [], 0
        for n in counts:
            level = [(pieces[k], ids[k]) for k in range(at, at + n)]
            at += n
            while len(level) > 1:
                level = [self._join(*level[k : k + 2]) for k in range(0, len(level), 2)]
            out.append(level[0][1])
        return Ragged(np.concatenate(out), [len(x) for x in out])

    def decode(self, ids: Ragged) -> list[str]:
        """Text of each row of ids, special tokens included."""
        return self.tokenizer.decode_batch([ids[i].tolist() for i in range(len(ids))], skip_special_tokens=False)


@lru_cache(maxsize=1)
def word_bpe(spec: str) -> WordBpe:
    """The coder of a worker process, kept from task to task."""
    return WordBpe(spec)


def tokenizer_spec(path: str) -> str:
    """The text of a tokenizers JSON file, for the functions that take a spec."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file), ensure_ascii=False, separators=(",", ":"))


def bpe_round_trip(docs: DataFrame, spec: str, with_ids: bool = False, with_text: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8), with
    ``with_ids`` also the ids, and with ``with_text`` the decoded text. One row per input row,
    repeated rows included; a null or empty text has no tokens; other columns of
    ``docs`` are not read.
    """
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema += (", ids array<int>" if with_ids else "") + (", decoded string" if with_text else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_bpe(spec)
        for batch in (part for whole in batches for part in slices(whole, limit=TEXT_BYTES)):
            ids = coder.encode(batch.column("text").to_pylist())
            decoded = coder.decode(ids)
            columns = [
                batch.column("doc_id"),
                pa.array(ids.lengths),
                pa.array([hashlib.sha256(ids[i].astype("<u4").tobytes()).hexdigest() for i in range(len(ids))]),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(ids.starts.astype(np.int32)), pa.array(ids.flat.astype(np.int32))))
            if with_text:
                columns.append(pa.array(decoded, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, schema)
