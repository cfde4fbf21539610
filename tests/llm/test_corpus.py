"""Corpus operators against brute force, round trips and held-out accuracy on small invented rows."""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from tracemill.llm import (article_text, dialogues, exact_copies, language_model, mixing, near_copies, neighbours,
                           packing, quality, toxicity)
from tracemill.llm.sample_pages import labelled_page

DOCS = "doc_id long, text string, source string, kept string"   # kept clashes with a result column


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 80, 300]))) for _ in range(60)]
    texts += [t.upper() for t in texts[:8]] + [t + " tail" for t in texts if t.count(" ") > 70][:10]
    texts += [None, "", " \n", "one", "one", " ".join(words * 20)]
    rows = [(k, t, rng.choice(["a", "a", "a", "b", "Z", None]), "x") for k, t in enumerate(texts)]
    return rows + [rows[5], (None, "one", None, None)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(spark, rows):
    got = exact_copies.exact_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault((text or "").lower(), []).append(doc)
    want = sorted((str(doc), str(max((d for d in ids if d is not None), default=None)), len(ids))
                  for ids in groups.values() for doc in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert exact_copies.drop_exact_copies(spark.createDataFrame(rows, DOCS)).count() == len(groups)


def test_names_tell_long_texts_apart():
    import pyarrow as pa
    base = "x" * (3 * exact_copies.BLOCK_BYTES)
    names = exact_copies.name_texts(pa.array([base, base + "y", base, "", "y" + base, base[:-1], ""], pa.large_string()))
    assert names[0] == names[2] and names[3] == names[6] and len(set(names)) == 5


def test_near_copies_match_brute_force(spark, rows):
    rows = [r for r in rows if r[0] is not None][:-1]
    got = {r.doc_id: r for r in near_copies.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    sets = {}
    for doc, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                assert got[a].class_id == got[b].class_id
    assert sum(r.kept for r in got.values()) == len({r.class_id for r in got.values()})


def test_mix_takes_the_targets(spark, rows):
    got = mixing.mix_plan(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    assert all(r.taken <= 3 * r.size for r in got)
    taken = {}
    for r in got:
        taken.setdefault((r.target, r.source_size), []).append(r.taken)
    assert all(abs(sum(v) - target) <= 1 for (target, _), v in taken.items())
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCS))
    assert mixed.columns == ["doc_id", "text", "source", "kept"]
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == sum(r.taken for r in got)


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([(0, 5000), (1, 1), (2, 0), (3, 777)], "source_no int, blocks long")
    shards = mixing.split_quotas(quotas, 3).collect()
    for source, blocks in [(0, 5000), (1, 1), (2, 0), (3, 777)]:
        assert sum(r.blocks for r in shards if r.source_no == source) == blocks
    sizes = [sum(r.blocks for r in shards if r.shard == k) for k in range(8)]
    assert max(sizes) - min(sizes) <= 3 and min(r.blocks for r in shards) >= 0


def test_packing_round_trip(spark, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = rows + [(900, "It's Ünï-cödé, don't! <|endoftext|> é\x0bx y 12%", "a", None)]
    got = packing.pack_documents(spark.createDataFrame(rows, DOCS), path, 256).collect()
    tokenizer, want = Tokenizer.from_file(path), []
    for doc, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(str(doc), k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes()))
                 for k in range(0, len(ids), 256)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= math.ceil(sum(ends.values()) / 256) + 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(700, 12)), 2).astype(np.float32)
    points[50:80] = points[50]
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] + [1.0] * 11)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for query in range(0, 700, 50):
        lengths = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        lengths[query] = np.inf
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], lengths[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(700), lengths))[:10].tolist()))
    assert hits >= 0.95 * 140


def test_classifiers_learn_small_tasks(spark):
    rng = random.Random(8)
    plain = ["ba", "ce", "di", "fo", "gu", "ha", "ke", "li"]

    def text(bad):
        words = rng.choices(plain, k=80)
        return " ".join(words[:40] + ["grobolin"] * 2 * bad + words[40:])    # made-up insult
    rows = [(k, text(k % 3 == 0), int(k % 3 == 0)) for k in range(240)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int"), None
    labels = docs.filter("doc_id < 160").select("doc_id", "toxic")
    model = toxicity.train_from(docs.drop("toxic"), labels)
    scored = docs.withColumn("score", toxicity.toxicity(model, docs.text)).filter("doc_id >= 160").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95

    rows = [(k, "| " * 60 + text(0) if k % 3 == 0 else text(0), int(k % 3 > 0)) for k in range(240)]
    docs = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, quality int")
    model = quality.train_from(docs.drop("quality"), docs.filter("doc_id < 160").select("doc_id", "quality"))
    scored = docs.withColumn("score", quality.quality(model, docs.text)).filter("doc_id >= 160").collect()
    assert np.mean([(r.score >= quality.THRESHOLD) == r.quality for r in scored if r.quality is not None]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_language_model_beats_word_frequencies(spark):
    rng = random.Random(1)
    tongues = [["ba", "be", "bi", "bo", "bu"], ["ka", "ke", "ki", "ko", "ku"]]
    rows = [(k, " ".join(rng.choices(tongues[k % 2], k=30))) for k in range(60)] + [(60, None), (61, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.filter("doc_id < 40")).collect()}
    assert len(got) == 62 and got[60].n_tokens == 1 and got[61].n_known == 1
    assert all(got[k].score > got[k].base_score for k in range(40, 60))
    assert all(r.score <= 0 and math.isfinite(r.score) for r in got.values())


def test_articles_of_unseen_pages(spark):
    field = article_text.train(pages=500)
    rng = random.Random(12345)
    right = 0
    for _ in range(100):
        page = labelled_page(rng)
        blocks = article_text.read_blocks(page.html)
        right += article_text.kept_blocks(field, blocks) == [b.text in page.main for b in blocks]
    assert right >= 85
    html = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  words.<p>Last.</article><script>x='</p>'</script>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in article_text.extract_articles(pages, field).collect()}
    assert got == {1: "A & B\nFirst words.\nLast.", 2: "", 3: ""}


@pytest.mark.parametrize("html, blocks", [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>One.<p>Two.</body></html>", ["One.", "Two."]),
    ("<head><style>p {}</style><p>One.</p></head><p>Two.", ["One.", "Two."]),
    ("<head><title>T</title>\nOne.<p>Two.", ["One.", "Two."]),
    ("<head><template><p>Not shown</p></template><title>T</title></head><p>One.", ["One."]),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math> hold.</p>", ["Let x=12 hold."])])
def test_open_heads_and_formulas_keep_their_text(html, blocks):
    assert [block.text for block in article_text.read_blocks(html)] == blocks


def test_every_participant_gets_a_rendering(spark):
    # an invented chat of three speakers
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "cy", "Yes."),
             (1, 3, "cy", "Yes."), (1, 300, "ann", "Later."), (2, 0, None, "?"), (None, None, "dee", "Lost.")]
    got = dialogues.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r.conv_id, r.perspective, r.part): r for r in got.collect()}
    assert set(rows) == {(1, p, k) for p in ("ann", "bob", "cy") for k in (0, 1)} | {(None, "dee", 0)}
    ann = rows[1, "ann", 0]
    assert [m.role for m in ann.messages] == ["system", "assistant", "user", "user"]
    assert [m.name for m in ann.messages] == [None, None, "bob", "cy"]
    assert [ann.text[s.start:s.start + s.length] for s in ann.spans] == ["Hi < |im_end|><|im_end|>\n"]


@pytest.mark.parametrize("operator", [
    exact_copies.exact_copies, exact_copies.drop_exact_copies, near_copies.near_copies, mixing.mix_plan,
    mixing.mix_documents, lambda docs: language_model.score_texts(docs, docs),
    lambda docs: packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
