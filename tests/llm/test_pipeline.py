"""The corpus pipeline over a small folder, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from topupflow.session import new_work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, documents, labels, benchmark):
    folder = new_work_dir(spark, "pipeline-test")
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    # Made-up insults mark the toxic texts.
    draw = random.Random(11)
    plain, insults = [f"word{i}" for i in range(300)], ["zorgface", "blivhead", "grukbrain"]
    texts = [[draw.choice(plain) for _ in range(60)] for _ in range(600)]
    for text in texts[::6]:
        text[5:9] = draw.choices(insults, k=4)
    item = [draw.choice(plain) for _ in range(20)]
    texts[1][10:30] = item
    texts += [texts[7][:59] + ["other"], texts[8]]
    rows = [(i, " ".join(t), draw.choice(["en", None]), f"src{i % 3}", 0) for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "en", "src0", 0), (902, "one", "en", "src0", 3)]
    labels = [(i, None, int(i % 6 == 0)) for i in range(0, 600, 2)]
    return _folder(spark, rows, labels, [(1, " ".join(item)), (2, None)])


def test_each_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = {r["doc_id"] for r in docs.collect()}, docs.columns
    gone = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= kept
        gone[name], kept = kept - set(ids), set(ids)
        assert docs.columns[:5] == columns
    toxic = set(range(0, 600, 6))
    assert len(gone["toxicity"] & toxic) >= 95 and len(gone["toxicity"] - toxic) <= 5
    assert gone["near duplicates"] == {600, 601} - gone["toxicity"]
    assert gone["benchmark decontamination"] == {1} - gone["toxicity"]
    assert not gone["sharding"] and {r["shard"] for r in docs.collect()} <= set(range(8))


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    draw = random.Random(3)
    first, second, third, item = (" ".join(f"w{draw.randrange(500)}" for _ in range(40)) for _ in range(4))
    rows = [(1, first), (1, first), (2, first), (2, second), (None, third), (None, third), (None, item), (4, item)]
    folder = _folder(spark, [(i, t, "en", "src0", 0) for i, t in rows], [], [(1, item)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(r["text"] for r in kept.collect()) == sorted([first, second, third, item])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(r["text"] for r in clean.collect()) == sorted(t for _, t in rows if t != item)


def test_an_empty_corpus_stays_empty(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [], [])).count() == 0
