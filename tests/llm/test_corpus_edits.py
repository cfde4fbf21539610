"""Line removal, resampling and middle filling against plain versions, on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracemill.llm import fill_in_middle, line_copies, resampling

DOCS = "doc_id long, text string, keep string, score string, copy long"   # the last three clash with own columns


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    lines = ["", " ", "short", "x" * 19, "x" * 20, "é" * 19, "é" * 20] + [
        " ".join(rng.choices(["Some", "words", "of", "你好", "a", "line", "7up"], k=rng.randint(3, 9))) for _ in range(40)]
    shapes = [lambda s: s, str.upper, lambda s: f" \t{s}\r", lambda s: s + "\x0b", lambda s: s + " "]
    texts = ["\n".join(rng.choice(shapes)(rng.choice(lines)) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", "no end", "end\n", "with <P> mark\nand more", "你好\n\U0001f600\né", "a b " * 50_000,
              "\n".join(lines * 300)]
    rows = [(k, text, "x", "y", 1) for k, text in enumerate(texts)]
    other = (3, "another text\n" + lines[-1] + "\nunder a used id", None, None, None)
    return rows + [rows[5], other, (None, "\n".join(lines), None, None, None), (None, None, None, None, None)]


def line_key(line):
    stripped = line.strip(" \t\n\x0b\x0c\r")
    return re.sub("[A-Z]", lambda m: m.group().lower(), stripped)


def without_repeats(rows, min_chars=20, min_documents=3):
    holders = defaultdict(set)
    smallest = -(1 << 63)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(line_key(line)) >= min_chars:
                holders[line_key(line)].add(smallest if doc is None else doc)
    out = []
    for doc, text, *_ in rows:
        own, lines = smallest if doc is None else doc, (text or "").split("\n")
        stay = [x for x in lines if not (len(holders[line_key(x)]) >= min_documents and own != max(holders[line_key(x)]))]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines(spark, rows, partitions, monkeypatch):
    """Forty ranges split single lines over many tasks."""
    if partitions > 1:
        monkeypatch.setattr(line_copies, "_ROWS", 97)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = line_copies.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((tuple(r) for r in got), key=repr) == without_repeats(rows)


def test_first_documents_of_split_keys():
    """One pass per slice of the sorted keys, then the open rest, drops the same lines wherever the slices are cut."""
    import pyarrow as pa
    rng = random.Random(3)
    rows = sorted({(rng.choice([1, 1, 1, 2, 3]), 0, -rng.randint(1, 9), 0, k) for k in range(60)})
    rows = np.array([(a, b, -c, d, e) for a, b, c, d, e in rows])
    documents = {key: sorted({r[2] for r in rows.tolist() if r[0] == key}) for key in (1, 2, 3)}
    want = sorted(r[4] for r in rows.tolist() if len(documents[r[0]]) >= 3 and r[2] != documents[r[0]][-1])
    for cut in range(1, 60):
        dropped, unsettled = [], []
        for part in (rows[:cut], rows[cut:]):
            batches = [line_copies._batch(part[k:k + 7]) for k in range(0, len(part), 7)]
            for batch in line_copies._later_documents(3)(iter(batches)):
                for r in zip(*(c.to_pylist() for c in batch.columns)):
                    dropped.append(r[4]) if r[0] is None else unsettled.append(r)
        for key in {r[0] for r in unsettled}:
            seen = {r[2] for r in unsettled if r[0] == key}
            if len(seen) >= 3:
                dropped += [r[4] for r in unsettled if r[0] == key and r[2] < max(seen) and r[4] >= 0]
        assert sorted(dropped) == want, cut


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def grams(text, longest):
    words = words_of(text)
    return [b" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest,slice_bytes", [(1, 1 << 20), (3, 50)])
def test_resampling(spark, rows, longest, slice_bytes, monkeypatch):
    monkeypatch.setattr(resampling, "_SLICE", slice_bytes)
    rows = [r for r in rows if len(r[1] or "") < 100_000]
    target = ["some words of a line", None, "7UP words", "", "new terms"]
    got = resampling.resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string"),
                              share=30, min_words=5, longest=longest).collect()
    size = resampling.BUCKETS
    corpus = Counter(zlib.crc32(g) % size for r in rows for g in grams(r[1], longest))
    wanted = Counter(zlib.crc32(g) % size for t in target for g in grams(t, longest))
    whole, other = sum(corpus.values()) + size, sum(wanted.values()) + size

    def gain(bucket):
        return math.floor(1000 * math.log((wanted[bucket] + 1) * whole / ((corpus[bucket] + 1) * other)))

    scored = []
    for doc, text, *_ in rows:
        found = [gain(zlib.crc32(g) % size) for g in grams(text, longest)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        scored.append((doc, len(found), weight, score, len(words_of(text)) >= 5))
    assert sorted(map(repr, scored_part(got))) == sorted(repr(s[:4]) for s in scored)
    best = sorted((-s[3], math.inf if s[0] is None else s[0]) for s in scored if s[4])
    best = best[:len(best) * 30 // 100]
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(best) + 1))
    assert [(-r.score, math.inf if r.doc_id is None else r.doc_id) for r in drawn] == best


def scored_part(rows):
    return [(r.doc_id, r.n_features, r.weight, r.score) for r in rows]


def test_select_key_with_ties(spark):
    rng = random.Random(1)
    keys = [(rng.choice([-5, 0, 0, 0, 7]), rng.randint(0, 30)) for _ in range(300)] + [(0, 9)] * 100
    frame = spark.createDataFrame(keys, "`order` long, doc long").cache()
    for k in (1, 2, 150, 399, 400):
        assert resampling.select_key(frame, k) == sorted(keys)[k - 1]


def test_middle_filling(spark, rows):
    frame = spark.createDataFrame(rows, DOCS)
    turned = fill_in_middle.fill_in_middle(frame)
    got = turned.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    want = []
    for doc, text, *_ in rows:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or re.search("<[PSM]>", text):
            want.append((doc, len(lines), "plain", None, None, text, text))
        elif h[3] % 100 < 50:
            want.append((doc, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            want.append((doc, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    assert sorted((tuple(r) for r in got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in fill_in_middle.fill_in_middle(frame, changed=0).collect()} == {"plain"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert line_copies.drop_repeated_lines(empty).count() == 0
    assert resampling.resample(empty, empty).count() == 0
    assert fill_in_middle.fill_in_middle(empty).count() == 0
    one = spark.createDataFrame([(1, "word " * 30, None, None, None)], DOCS)
    assert resampling.resample(one, empty, share=100).first()["rank"] == 1
