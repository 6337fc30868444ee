"""Each stage of the corpus pipeline on small rows with odd values; all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, place int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or ""), "kept", 7) for i, text, lang in rows], DOCS)


def _prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(1, _prose(100, 12)), (None, _prose(101, 12)), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_keep_columns_and_take_empty_tables(spark, folder, name, stage):
    docs = _docs(spark, [])
    got = stage(spark, docs, folder)
    assert got.columns[: len(docs.columns)] == docs.columns and got.count() == 0


def test_documents_without_any_labels_stay(spark, folder):
    rows = [(i, _prose(i), None) for i in range(5)] + [(6, None, None)]
    assert pipeline.known_languages(spark, _docs(spark, rows), folder).count() == 6


def test_texts_of_known_languages_stay(spark, folder):
    rows = [(i, _prose(i), "en") for i in range(20)] + [(20, None, "en"), (21, "", None), (22, _prose(22), None)]
    got = {r.doc_id: (r.lang, r.found) for r in pipeline.known_languages(spark, _docs(spark, rows), folder).collect()}
    assert got == {i: ("en", "kept") for i in [*range(20), 22]}


def test_one_text_of_each_group_stays_whatever_the_ids(spark, folder):
    a, b, c, d = map(_prose, range(4))
    rows = [(1, a, "en"), (1, b, "en"), (2, a, "en"), (None, c, "en"), (None, c, "en"), (None, d, "en"), (5, d, "en"), (5, d, "en"), (7, None, "en")]
    got = pipeline.one_of_each_group(spark, _docs(spark, rows), folder).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([(1, a), (1, b), (None, c), (5, d), (7, None)], key=str)


def test_repeated_passages_go_from_all_texts(spark, folder):
    passage, own = _prose(7, 80), [_prose(i, 20) for i in range(3)]
    rows = [(i, f"{text} {passage}", "en") for i, text in enumerate(own)] + [(4, None, "en"), (5, "é" * 150, "en")]
    got = {r.doc_id: r for r in pipeline.without_repeats(spark, _docs(spark, rows), folder).collect()}
    assert got[4].text is None and got[5].text == ""  # its 300 bytes repeat the same 200 at every other byte
    for i, text in enumerate(own):  # a last letter may belong to the repeat, if all texts share it
        assert text.startswith(got[i].text) and len(got[i].text) > len(text) - 3 and got[i].n_chars == len(got[i].text)


def test_documents_with_benchmark_text_go_also_for_items_without_id(spark, folder):
    rows = [(i, f"{_prose(i)} {item} {_prose(i + 50)}", "en") for i, item in enumerate([_prose(100, 12), _prose(101, 12), "clean"])]
    rows += [(3, None, "en"), (2, rows[2][1], "en"), (4, _prose(9, 20_000), "en")]
    got = pipeline.without_benchmark(spark, _docs(spark, rows), folder)
    assert sorted(r.doc_id for r in got.collect()) == [2, 2, 3, 4]


def test_mixing_keeps_null_texts_and_repeated_rows(spark, folder):
    rows = [(i % 50, None if i % 7 == 0 else _prose(i % 50, 5), "en") for i in range(100)]
    got = pipeline.mixed_sources(spark, _docs(spark, rows), folder)
    assert 50 < got.count() < 200 and got.where("text is null").count() > 0
