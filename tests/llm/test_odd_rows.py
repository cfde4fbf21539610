"""Few labels, odd pages, clashing columns, repeated ids and long dialogues. All rows are made up."""

import random

import pytest

from tracemill.llm import article_text, dialogues, exact_copies, mixing, quality, toxicity


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 9])
def test_classifiers_take_few_labels(spark, n):
    rows = [(k, f"some words {k}", k % 2) for k in range(n)]
    docs = spark.createDataFrame([*rows, (99, None, 0)], "doc_id long, text string, label int")
    labels = docs.filter("doc_id < 99")
    for module, name in ((toxicity, "toxic"), (quality, "quality")):
        model = module.train_from(docs, labels.withColumnRenamed("label", name).select("doc_id", name))
        scores = docs.select(getattr(module, "toxicity" if module is toxicity else "quality")(model, docs.text)).collect()
        assert len(scores) == n + 1 and all(0 <= s[0] <= 1 for s in scores)


@pytest.mark.parametrize("html, blocks", [
    ("<p>One.<![foo[x]]><p>Two.", ["One.", "Two."]), ("<p>One.<![CDATA[x]]>", ["One."]), ("<p>One.<![if", ["One."]),
    ("<p>One.<!-- <p>Two.</p> <b>x", ["One."]), ("<p>One.<!-- a > b --><p>Two.", ["One.", "Two."]),
    ("<p>One.<!--><p>Two.", ["One.", "Two."]), ("<p>One.<!---><p>Two.", ["One.", "Two."])])
def test_odd_comments(html, blocks):
    assert [block.text for block in article_text.read_blocks(html)] == blocks


def test_dropped_copies_with_any_column_names(spark):
    names = ["doc_id", "text", "again", "kept_id", "digest", "n", "own", "row", "id", "kept"]
    rows = [(1, "a", *"xxxxxxxx"), (2, "A", *"yyyyyyyy"), (3, "b", *"zzzzzzzz"), (3, "b", *"zzzzzzzz"), (3, "c", *"zzzzzzzz")]
    docs = spark.createDataFrame(rows, names)
    got = exact_copies.drop_exact_copies(docs)
    assert got.columns == names and sorted(map(tuple, got.collect())) == sorted([rows[1], rows[2], rows[4]])


def test_mix_of_repeated_ids_does_not_depend_on_their_order(spark):
    rng = random.Random(4)
    rows = [(k % 7 if k % 5 else None, " ".join(["w"] * rng.randint(1, 90)), rng.choice("ab")) for k in range(120)]
    plans = []
    for _ in range(3):
        rng.shuffle(rows)
        plan = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5))
        plans.append(sorted((str(r.doc_id), r.size, r.target, r.taken) for r in plan.collect()))
    assert plans[0] == plans[1] == plans[2]


def test_whole_documents_come_near_the_targets(spark):
    rng = random.Random(9)
    rows = [(k, " ".join([f"w{k}"] * rng.randint(1, 60)), rng.choice("abb")) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts, taken = dict((r[0], r[1]) for r in rows), {}
    for r in mixing.mix_documents(docs, whole=True).collect():
        assert r.text == texts[r.doc_id]
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "ab"}
    first = min(3 * sizes["a"], sum(sizes.values()) / 3)
    assert abs(taken["a"] - first) <= 30.5 and abs(taken["b"] - (sum(sizes.values()) - first)) <= 30.5


def test_system_turns_head_every_part(spark):
    turns = [(1, 0, "system", "Be kind.")] + [(1, k, "ann" if k % 2 else "bob", f"t{k}") for k in range(1, 700)]
    got = dialogues.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = got.filter("perspective = 'ann'").orderBy("part").collect()
    assert [len(r.messages) for r in rows] == [256, 257, 189] and all(r.messages[0].content == "Be kind." for r in rows)
    assert rows[1].text[rows[1].spans[0].start:].startswith("t257")
