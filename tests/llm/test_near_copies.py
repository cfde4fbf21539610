"""Classes of near-copies against brute force in both directions, with nodes of many slices."""

import random

import pytest

from tracemill.llm import near_copies


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts, similarity):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    links = [set() for _ in texts]

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                root[other] = one
                if sets[a] != sets[b] or texts[a].lower().split() != texts[b].lower().split():
                    links[a].add(texts[b].lower())
                    links[b].add(texts[a].lower())
    return [find(k) for k in range(len(texts))], [len(x) for x in links]


@pytest.mark.parametrize("tile, tile_words", [(1024, 2_000_000), (40, 2_000_000), (1024, 800)])
def test_classes_equal_brute_force(spark, monkeypatch, tile, tile_words):
    """Groups of edited texts; with small slices a group is spread over many of them, some of which get no text."""
    monkeypatch.setattr(near_copies, "TILE", tile)
    monkeypatch.setattr(near_copies, "TILE_WORDS", tile_words)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    texts = []
    for size, edits in [(150, 2), (150, 8), (80, 4), (3, 3)] + [(1, 0)] * 60:
        base = rng.choices(words, k=200)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(200)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", texts[0].upper()]
    got = {r.doc_id: r for r in near_copies.near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    want, links = brute_classes(texts, 0.8)
    assert [got[k].class_id for k in range(len(texts))] == want
    assert sum(r.kept for r in got.values()) == len(set(want))
    found = [got[k].n_links for k in range(len(texts))]
    assert all(a <= b and (a > 0) == (b > 0) for a, b in zip(found, links))
    assert sum(found) > 0.99 * sum(links)


def test_a_group_of_alike_texts_is_not_split_further(spark):
    """Each text of a large group enters few nodes of the search, and they all meet in one crowd."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    base, texts = rng.choices(words, k=200), []
    for _ in range(300):
        copy = list(base)
        for place in rng.sample(range(200), 5):
            copy[place] = rng.choice(words)
        texts.append(" ".join(copy))
    sketches = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").mapInArrow(
        near_copies._sketch, near_copies._SKETCH).cache()
    nodes = near_copies._nodes(spark, sketches, near_copies.SIMILARITY, near_copies.RECALL).cache()
    assert nodes.count() < 15 * len(texts)
    crowds = near_copies._join_large(nodes, sketches).groupBy("node").count().collect()
    assert max(r["count"] for r in crowds) == len(texts)
