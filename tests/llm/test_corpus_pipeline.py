"""The five stages of the corpus pipeline on odd documents made up for the tests."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def kept_after(spark, tokenizer_dir):
    unlike = lambda key, n: " ".join(f"{key}{i}" for i in range(n))
    passage = unlike("shared", 60)
    texts = [
        None, "", "too short", unlike("a", 300), unlike("a", 300), unlike("a", 299) + " other",
        unlike("b", 100) + ".\n" + passage, unlike("c", 100) + ".\n" + passage, "no " * 50, "漢字 " + unlike("d", 40), unlike("e", 30_000),
    ]
    rows = [(i, t, "en", None if i % 2 else "s", len(t or ""), "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string")
    found = {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        found[name] = docs
    return found


def ids(docs):
    return {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_keep_the_columns_of_documents(kept_after):
    for name, docs in list(kept_after.items())[:-1]:
        assert docs.columns == kept_after["start"].columns, name


def test_each_stage_decides(kept_after):
    assert ids(kept_after["quality"]) == {3, 4, 5, 6, 7, 9, 10}
    lines = {r["doc_id"]: r["text"] for r in kept_after["lines"].collect()}
    assert "shared30" in lines[6] and "shared30" not in lines[7] and "c99" in lines[7]
    assert {3, 6, 7, 9, 10} <= ids(kept_after["near_duplicates"]) and 4 not in ids(kept_after["near_duplicates"])
    assert ids(kept_after["mixture"]) <= ids(kept_after["near_duplicates"])


def test_tokens_are_those_of_the_mixture(kept_after):
    mixed, tokens = kept_after["mixture"], kept_after["tokens"]
    assert tokens.count() == mixed.count() and ids(tokens) == ids(mixed)
    assert all(r["n_tokens"] == len(r["ids"]) for r in tokens.collect())
    assert "decoded" not in tokens.columns


def test_no_documents(spark, no_docs, tokenizer_dir):
    docs = no_docs.selectExpr("*", "0L as n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0
