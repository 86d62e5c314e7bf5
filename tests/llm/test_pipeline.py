"""The corpus pipeline, stage by stage, on a small made-up folder of tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"

#: Invented abuse and an invented password, made up for these tests.
ABUSE = ["vilgrok", "snarfud", "blethop"]
SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    plain = ["".join(draw.choices(["ra", "li", "mo", "ten", "sul", "ke"], k=draw.randint(2, 4))) for _ in range(400)]
    out = {}
    for i in range(300):
        words = draw.choices(plain, k=60)
        if i % 5 == 0:
            words[::6] = draw.choices(ABUSE, k=10)
        out[i] = " ".join(words)
    out[301] = " ".join(out[1].split()[:59]) + " end"  # a near copy of 1
    item = " ".join(draw.choices(plain, k=25))
    out[302] = " ".join(draw.choices(plain, k=80)) + " " + item
    out[303] = " ".join(draw.choices(plain, k=80)) + f"\n{SECRET}\n"
    return out | {304: None, 305: "", 306: "one two"}, item


@pytest.fixture()
def folder(spark, texts, out_dir):
    def write(docs=None, labels=None, items=None):
        docs = texts[0] if docs is None else docs
        labels = {i: int(i % 5 == 0) for i in range(300)} if labels is None else labels
        items = [texts[1], None] if items is None else items
        tables = {
            "documents": ([(i, t, "en", None, len(t or "")) for i, t in docs.items()], DOCUMENTS),
            "labels": ([(i, 1, toxic) for i, toxic in labels.items()], LABELS),
            "benchmark": (list(enumerate(items)), "item_id long, text string"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/{name}.parquet")
        return out_dir

    return write


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_takes_out_what_it_should_and_nothing_else(spark, texts, folder):
    root = folder()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    toxic = {i for i in range(300) if i % 5 == 0}
    kept = stages["toxicity"](spark, docs, root)
    assert kept.columns == docs.columns
    assert ids(kept) == set(texts[0]) - toxic
    single = stages["near_duplicates"](spark, docs, root)
    assert single.columns == docs.columns
    assert len(ids(single) & {1, 301}) == 1 and len(ids(single) & {304, 305}) >= 1
    assert ids(single) >= set(texts[0]) - {1, 301, 304, 305}
    clean = stages["decontamination"](spark, docs, root)
    assert clean.columns == docs.columns and ids(clean) == set(texts[0]) - {302}
    masked = {r.doc_id: r.text for r in stages["secrets"](spark, docs, root).collect()}
    assert "hunter2" not in masked.pop(303)
    assert masked == {i: t for i, t in texts[0].items() if i != 303}
    packed = stages["packing"](spark, docs, root).collect()
    assert {r.doc_id for r in packed} == set(texts[0])
    assert all(len(r.ids) == r.length for r in packed)


def test_without_labels_every_document_stays(spark, texts, folder):
    root = folder(labels={})
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert ids(corpus_pipeline.drop_toxic(spark, docs, root)) == set(texts[0])


def test_few_labels_still_teach_the_filter(spark, texts, folder):
    root = folder(labels={5: 1, 6: 0, 7: 0})
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert ids(corpus_pipeline.drop_toxic(spark, docs, root)) >= {i for i in texts[0] if i % 5 or i > 299}


def test_whole_run_on_normal_and_empty_tables(spark, texts, folder):
    left = ids(corpus_pipeline.run(spark, folder()))
    assert not left & {0, 5, 295, 302}
    assert left >= {2, 3, 303, 306}


def test_empty_tables_give_an_empty_result(spark, folder):
    assert corpus_pipeline.run(spark, folder({}, {}, [])).count() == 0
