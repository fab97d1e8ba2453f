"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed once with
each dictionary, and the language whose dictionary makes it smallest wins. A
narrow win is marked as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from cratedigger.llm.arrow_text import slices

#: Bytes of sample text in a language's dictionary, at most.
DICTIONARY_BYTES = 96 << 10
#: Texts that the sample of a language draws from, about, and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 2_000
#: A text is uncertain if the second smallest result is larger by a smaller share.
MIN_MARGIN = 0.02
#: Compression levels. Short texts get a more thorough one: a few bytes decide there.
LEVEL, SHORT_LEVEL, SHORT_BYTES = 6, 12, 1_000


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with each run of other characters than letters made one
    space, so that marks and numbers don't count; null counts as empty."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(lower, r"[^\p{L}]+", " "))


def fit_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each lang of ``docs`` (doc_id, text, lang), from a bounded
    sample: about ``SAMPLE_TEXTS`` texts of each language, chosen by a hash of
    doc_id, and up to ``SAMPLE_CHARS`` characters of each. Rows without a text or
    a lang aren't used."""
    docs = docs.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    sizes = dict(docs.groupBy("lang").count().collect())
    if not sizes:
        return {}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))])
    sample = docs.where(place < share[F.col("lang")]).select("lang", place.alias("place"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["place"], r["text"])):
        texts[row["lang"]].append(row["text"])
    joined = letters_only(pa.array(["\n".join(own) for own in texts.values()], pa.string())).to_pylist()
    return {lang: own.encode()[:DICTIONARY_BYTES] for lang, own in zip(texts, joined) if own}


class CompressionClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.langs = sorted(dictionaries)
        self.coders = {level: [self._coder(dictionaries[lang], level) for lang in self.langs] for level in (LEVEL, SHORT_LEVEL)}

    @staticmethod
    def _coder(sample: bytes, level: int) -> ZstdCompressor:
        content = ZstdCompressionDict(sample, dict_type=DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        return ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False)

    def sizes(self, letters: str) -> np.ndarray:
        """Compressed size of a text under each language's dictionary."""
        data = letters.encode()
        return np.array([len(c.compress(data)) for c in self.coders[LEVEL if len(data) > SHORT_BYTES else SHORT_LEVEL]])


def identify_language(docs: DataFrame, dictionaries: Mapping[str, bytes]) -> DataFrame:
    """The language of every whole text.

    Returns doc_id, lang (a key of ``dictionaries``, ties to the first by name),
    score (0 to 1: by what share the best result is smaller than the second) and
    certain (false where that margin is narrow). A text that is null or has no letter, and any text where
    there are no dictionaries, gets ``und`` with score 0. One row per input row;
    other columns of ``docs`` are not read.
    """
    dictionaries = dict(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CompressionClassifier(dictionaries)
        for batch in batches:
            langs, scores, certain = [], [], []
            for text in (t for part in slices(batch) for t in letters_only(part.column("text")).to_pylist()):
                if not text or not model.langs:
                    langs.append("und")
                    scores.append(0.0)
                    certain.append(False)
                    continue
                sizes = model.sizes(text)
                best = int(np.argmin(sizes))
                second = int(np.min(np.delete(sizes, best), initial=2 * int(sizes[best])))
                langs.append(model.langs[best])
                scores.append(1 - int(sizes[best]) / max(second, 1))
                certain.append(second - int(sizes[best]) >= MIN_MARGIN * second)
            columns = [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "score", "certain"])

    ids = F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(run, "doc_id bigint, lang string, score double, certain boolean")
