"""Each operator against a plain version of itself, on small odd rows."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratedigger.llm import bpe, compression_langid, hamming_search, lattice_lm, line_dedup, repetition, simhash, source_mixing, token_files, url_filters
from cratedigger.llm.arrow_text import slices
from cratedigger.llm.url_filters import Rule
from cratedigger.sources.storage import new_run_dir


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_url_rules_fit_host_subdomains_and_path_start(spark):
    rules = (Rule("com/", allow=True), Rule("example.com/en/"), Rule("www.example.com/en/", allow=True))
    urls = {
        None: ("", "", None),
        "example.com/en/": ("", "", None),
        "http://Example.COM/en/1?x=/a": ("example.com", "/en/1", "example.com/en/"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com#/en/": ("example.com", "", None),
        "http://example.org/com/": ("example.org", "/com/", None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "page_id int, url string, rule string")
    found = {r["page_id"]: r for r in url_filters.filter_urls(pages, rules).collect()}
    assert len(found) == len(urls) + 1
    for i, expected in enumerate(urls.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == expected
    assert found[2]["verdict"] == "block" and found[3]["verdict"] == "allow"


def test_general_rules_fit_whole_words_and_steps(spark):
    verdicts = {  # addresses made up for the test
        "http://m.lucky-casino-club.example.com/a": "block",
        "http://BETTING.example.org": "block",
        "http://x.adserver.example.org/1": "block",
        "http://buy-viagra-now.example.org/en/1": "block",
        "http://free.porn/": "block",
        "http://example.org/shop/Cart": "block",
        "http://example.org/login.php?next=/": "block",
        "http://example.org/login/": "block",
        "http://alphabets.example.org/essex/": "allow",
        "http://adult-education.example.org/courses": "allow",
        "http://example.org/casino/history": "allow",
        "http://example.org/cartoons/blogin": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(verdicts)), "page_id int, url string")
    found = {r["page_id"]: r for r in url_filters.filter_urls(pages, ()).collect()}
    assert [found[i]["verdict"] for i in range(len(verdicts))] == list(verdicts.values())
    assert all(r["rule"] is None for r in found.values())


def test_repetition_limits_decide_beyond_the_base_check(spark):
    """Texts made up for the test: a phrase between changing words, long words repeated,
    and a clean text in which one sentence occurs twice."""
    unlike = [f"w{i}" for i in range(80)]
    phrase = " ".join(f"buy now {w}" for w in unlike[:20])
    long_words = " ".join(["extraordinarily incomprehensible internationalization notwithstanding counterrevolutionary"] * 2 + unlike)
    clean = " ".join([*unlike, "and so it ends here again.", *(f"v{i}" for i in range(20)), "and so it ends here again."])
    found = repetition.repetition_report(spark.createDataFrame(list(enumerate([phrase, long_words, clean])), "doc_id int, text string"))
    assert [(r["base_failed"], r["kept"]) for r in found.orderBy("doc_id").collect()] == [(False, False), (False, False), (False, True)]


def test_repetition_counts(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in repetition.repetition_report(odd_docs).collect()}
    for i, text in texts(odd_docs).items():
        own = words(text)
        runs = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        covered = {j for k in range(len(own) - 4) if runs[tuple(own[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["run_words_5"]) == (len(own), sum(map(len, own)), len(covered))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
    assert found[3]["kept"] and not found[7]["kept"]
    kept = repetition.keep_unrepetitive(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.columns == odd_docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}
    assert repetition.repetition_report(no_docs).count() == 0


def test_line_dedup_keeps_the_first_occurrence(odd_docs, no_docs):
    found = texts(line_dedup.dedup_lines(odd_docs))
    given = texts(odd_docs)
    assert found[4] == "Another end." and found[5] == ""
    assert found[6] == "a\na\na"
    assert all(found[i] == given[i] for i in given if i not in (4, 5, 6))
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_passages_inside_lines_are_cut(spark):
    rng = random.Random(8)
    made_up = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(900)) + rng.choice(["", "", "", "", "", "", "."]) for _ in range(n))
    rows, passages = [], []
    for i in range(60):
        passage = made_up(50)
        wrapped = passage.replace(" ", "\n", 40).replace("\n", " ", 39)  # another line break inside the copy
        passages.append(passage.split())
        rows += [(i, f"{made_up(70)} {passage} {made_up(30)}"), (100 + i, f"É {made_up(40)} {wrapped} {made_up(60)}\nEnd {i}")]
    given = dict(rows)
    found = texts(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert all(found[i] == given[i] for i in range(60))
    left = [sum(w in set(found[100 + i].split()) for w in own) for i, own in enumerate(passages)]
    assert sum(n < 40 for n in left) >= 58 and sum(left) < 60 * 20
    for i, own in enumerate(passages):
        others = [w for w in given[100 + i].split() if w not in own]
        assert [w for w in found[100 + i].split() if w not in own] == others and found[100 + i].endswith(f"\nEnd {i}")


def test_simhash_groups_equal_all_pairs(spark, no_docs):
    rng = random.Random(4)
    base = [rng.choice("abcdefghij") * 3 + str(rng.randrange(40)) for _ in range(300)]
    rows = [(0, None), (1, " ")]
    for i in range(2, 90):
        own = list(base) if i % 2 else [rng.choice(base) for _ in range(60)]
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = "edit"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = np.array([simhash.fingerprint(t) for _, t in rows], dtype=np.uint64)
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (int(marks[a]) ^ int(marks[b])).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(rows))] == group
    assert all(int(found[i]["fingerprint"], 16) == int(marks[i]) for i in range(len(rows)))
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.simhash_groups(no_docs).count() == 0


def test_large_buckets_split_without_losing_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    near = np.uint64(rng.integers(2**63)) ^ np.left_shift(np.uint64(1), rng.integers(0, 64, (400, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    marks = np.unique(np.concatenate([near, rng.integers(0, 2**63, 200).astype(np.uint64)]))
    rows = spark.createDataFrame([(int(m), i) for i, m in enumerate(marks.view(np.int64))], "fingerprint bigint, node bigint")

    def groups():
        links = simhash.connected_components(simhash.near_links(rows, 4)).collect()
        return sorted((r["node"], r["component"]) for r in links)

    whole = groups()
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 20)
    assert groups() == whole and len(whole) > 300


def test_sources_meet_their_targets(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 200), None if i % 7 == 0 else f"s{i % 5}" if i % 3 else "s0") for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = source_mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and found and all(r["taken"] <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in found}
    assert math.isclose(sum(t for t, _ in targets.values()), total) and all(t <= 3 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 200
    again = source_mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert source_mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert source_mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert source_mixing.mix_sources(no_docs).count() == 0


def test_bpe_equals_the_library(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library, coder = Tokenizer.from_file(path), bpe.WordBpe(bpe.tokenizer_spec(path), piece_chars=64)
    rng = random.Random(3)
    parts = ["a", "the", "ing", "'s", "'", "!", "<|endoftext|>", " ", "É", "é", "̧", "İ", "12", "\n", "\x1c", "漢", "ab,", "Foo."]
    for _ in range(400):
        text = "".join(rng.choices(parts[: rng.choice([3, 6, len(parts)])], k=rng.choice([5, 60, 300])))
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    found = {r["doc_id"]: r for r in bpe.bpe_round_trip(odd_docs, bpe.tokenizer_spec(path)).collect()}
    for i, text in texts(odd_docs).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.bpe_round_trip(no_docs, bpe.tokenizer_spec(path)).count() == 0


def test_token_files_read_back_whole(spark, odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library, spec, out = Tokenizer.from_file(path), bpe.tokenizer_spec(path), new_run_dir(spark, "files")
    token_files.write_token_files(odd_docs, spec, out)
    found, start = {r["doc_id"]: r for r in token_files.read_token_files(spark, out, with_ids=True).collect()}, 0
    for i, text in sorted(texts(odd_docs).items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], found[i]["ids"]) == (start, ids)
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = new_run_dir(spark, "files")
    token_files.write_token_files(no_docs, spec, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("symbols,n", [(1, 5), (2, 9), (300, 4_000), (40_000, 60_000)])
def test_huffman_codes_are_short_and_exact(symbols, n):
    ids = np.random.default_rng(0).zipf(1.4, n) % symbols
    lengths = token_files.code_lengths(np.bincount(ids, minlength=symbols))
    assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1 and lengths.max() <= token_files.MAX_BITS
    code = token_files.HuffmanCode(lengths)
    bits, offsets = code.encode(ids)
    assert (code.decode(bits, offsets, n) == ids).all()


def test_word_chance_sums_over_all_segmentations(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        lattice = lattice_lm.PieceLattice(file.read())

    def chance(piece):
        keys, log_p = lattice.tables.get(len(piece), (np.zeros(0), None))
        at = np.flatnonzero(keys == np.uint64(lattice._hash(piece))) if len(keys) else []
        return math.exp(log_p[at[0]]) if len(at) else 0.0

    def spelled(word):
        return sum(chance(word[:k]) * (spelled(word[k:]) if k < len(word) else 1.0) for k in range(1, len(word) + 1))

    import pyarrow as pa

    own = ["the", "a", "there,", "漢é"]
    assert np.allclose(np.exp(lattice.log_words(pa.array(own))), [spelled(b" " + w.encode()) for w in own])


def test_document_scores(odd_docs, no_docs, tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    held = F.col("doc_id") % 3 == 0
    found = {r["doc_id"]: r for r in lattice_lm.score_documents(odd_docs, held, model, head_words=5).collect()}
    tokens = {i: [*words((t or "").encode().lower().decode()), None] for i, t in texts(odd_docs).items()}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9) and math.isfinite(found[i]["score"]) and found[i]["score"] < 0
    assert lattice_lm.score_documents(no_docs, held, model).count() == 0


def test_neighbours_reach_most_true_ones(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 64))
    vectors = [(i, (centres[i % 8] + 0.3 * rng.normal(size=64)).tolist()) for i in range(1_500)]
    odd = [(1_500, None), (1_501, [0.0] * 64), (1_502, [float("nan")] * 64), (1_503, [None] * 64), (1_600, vectors[0][1])]
    rows = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").repartition(3)
    found = hamming_search.nearest_neighbours(rows, F.col("vec_id") % 100 == 0).collect()
    ids, matrix = np.array([i for i, _ in vectors] + [1_600]), np.array([v for _, v in vectors] + [vectors[0][1]])
    hits = 0
    for q in range(0, 1_601, 100):
        if q == 1_500:
            continue
        gaps = np.sqrt(((matrix - matrix[ids == q]) ** 2).sum(axis=1))
        true = [i for i in ids[np.lexsort((ids, gaps))] if i != q][:10]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r["vec_id"] for r in own} & set(true))
    assert hits >= 0.9 * 160
    assert hamming_search.nearest_neighbours(rows.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_language_of_held_out_texts(spark, no_docs):
    own = {"en": "the house and the river were quiet that morning when they came".split(), "de": "das haus und der fluss waren still an jenem morgen als sie kamen".split()}
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(own[lang], k=rng.randrange(6, 60))), lang) for i, lang in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 $$", None)], "doc_id bigint, text string, lang string")
    dictionaries = compression_langid.fit_dictionaries(docs.where("doc_id % 4 > 0"))
    found = {r["doc_id"]: r for r in compression_langid.identify_language(docs, dictionaries).collect()}
    assert found[900]["lang"] == found[901]["lang"] == "und"
    assert np.mean([found[i]["lang"] == lang for i, _, lang in rows if i % 4 == 0]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert compression_langid.fit_dictionaries(no_docs) == {}
    assert compression_langid.identify_language(no_docs, {}).count() == 0


def test_line_dedup_keeps_columns_of_any_name(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, "a", 1), (2, passage + "\nmore", "b", 2), (3, None, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string, hash int")
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [(found[i]["spans"], found[i]["hash"]) for i in (1, 2, 3)] == [("a", 1), ("b", 2), ("c", 3)]
    assert found[1]["text"] == passage and "w30" not in found[2]["text"] and found[3]["text"] is None


def test_measuring_long_batches_takes_little_memory():
    """Workers hold the arrays of one slice, not of the whole batch."""
    # Made-up texts, 8 MB in all.
    words = [f"w{i * 7919 % 5003}" for i in range(2000)]
    column = pa.RecordBatch.from_arrays([pa.array([" ".join(words[i % 100 :]) for i in range(750)])], names=["text"])
    tracemalloc.start()
    for part in slices(column, limit=repetition.MEASURE_BYTES):
        repetition.judge(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6
