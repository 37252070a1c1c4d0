"""Each stage of the corpus pipeline on rows made up for the test, and all of them in a chain."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copy int, _words int"
ODD = [None, "", " ", "one", "Ü", None]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels and a benchmark, and documents: clean ones, then toxic, copied, contaminated and leaking ones."""
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("corpus"))
    clean = [" ".join(words(rng, 60)) for _ in range(300)]
    toxic = [f"{' '.join(words(rng, 20))} blarg {' '.join(words(rng, 20))} snork blarg" for _ in range(60)]
    items = [" ".join(words(rng, 15)) for _ in range(5)]
    texts = clean + toxic + [t + " more" for t in clean[:20]] + [f"{' '.join(words(rng, 30))} {items[k % 5]}" for k in range(10)]
    texts += [f'{t} token = "0123456789abcdef0123456789abcdef"' for t in (" ".join(words(rng, 40)) for _ in range(10))]
    kinds = ["clean"] * 300 + ["toxic"] * 60 + ["copy"] * 20 + ["leaked"] * 10 + ["secret"] * 10 + ["odd"] * len(ODD)
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", 7, 8) for i, t in enumerate(texts + ODD)]
    rows[-1] = (None, None, None, None, None, None, None, None)
    spark.createDataFrame([(i, int(k == "toxic")) for i, k in enumerate(kinds)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder, kinds


def test_stages(spark, tables):
    folder, kinds = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {kind: {i for i, k in enumerate(kinds) if k == kind and i < len(kinds) - 1} for kind in kinds}
    for (_, stage), gone in zip(corpus_pipeline.STAGES, ["toxic", "copy", "leaked", None]):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, gone
        rows = {r.doc_id: r for r in left.collect()}
        assert set(rows) == {None} | set().union(*(x for k, x in ids.items() if k != gone))
    assert all(rows[i].text.endswith('[secret]"') and rows[i].n_chars == len(rows[i].text) for i in ids["secret"])
    assert all(rows[i].text == r.text for i, r in {r.doc_id: r for r in docs.collect()}.items() if i not in ids["secret"])
    assert corpus_pipeline.mix(spark, docs, folder).columns[-1] == "copy"


def test_run(spark, tables):
    folder, kinds = tables
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {kinds[r.doc_id] for r in mixed} == {"clean", "secret", "odd"}
    left = [r for r in mixed if r.copy == 1]
    assert sum(len(r.text.split()) for r in mixed) == pytest.approx(1.5 * 60 * len(left), rel=0.1)


def test_empty(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0
