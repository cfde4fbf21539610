"""All stages of the corpus pipeline on a small table of invented documents."""

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(120)]
    bad = [" ".join(rng.choices(words, k=40) + ["grobolin"] * 3 + rng.choices(words, k=40)) for _ in range(60)]  # made-up insult
    near = [t + " one more" for t in texts[:10]]
    rows = [(k, t, "en", rng.choice(["a", "b", None]), "x", "y") for k, t in enumerate(
        texts + bad + texts[20:30] + near + [None, "", "short"])]
    columns = "doc_id long, text string, lang string, source string, kept_id string, again string"   # names that stages use
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(120 <= k < 180)) for k in range(180) if k % 3], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    from tracemill.session import cut_lineage
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts, kept = docs.columns, {r.doc_id: r.text for r in docs.collect()}, []
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder))
        if name != "packing":
            assert docs.columns == columns, name
            assert all(texts[r.doc_id] == r.text for r in docs.collect()), name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic, exact, near, mixed, packed = kept
    assert len(toxic & set(range(120, 180))) <= 3 and len(toxic - set(range(120, 180))) >= 140
    assert not exact & set(range(20, 30)) and toxic - exact <= {*range(20, 30), 200}     # 200 is null, 201 empty
    assert all((k in near) != (190 + k in near) for k in range(10) if {k, 190 + k} <= exact)
    assert len(mixed) > 60 and packed == mixed


def test_empty_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
