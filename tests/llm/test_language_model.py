"""The language model against counts by hand, and what it learns from rare words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tracemill.llm import language_model, word_contexts

DOCS = "doc_id long, text string"


def scores(spark, texts, training):
    """Scored rows of ``texts`` in order."""
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = language_model.score_texts(docs, spark.createDataFrame(list(enumerate(training)), DOCS)).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def rare_words(count):
    """Made-up words, so many that most of them share a class."""
    rng = random.Random(3)
    return sorted({"".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count)})


def test_base_score_equals_a_count_by_hand(spark):
    training = ["The cat  saw the\tCAT", None, "", "Ünder x a\n", "a", "b ünder the"]
    texts = ["the dog", "CAT cat\x0bcat", None, "", "a", "Ünder x Ünder ünder", " \n "]

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]

    counts = Counter(token for text in training for token in tokens(text))
    total = sum(counts.values())
    for row, text in zip(scores(spark, texts, training), texts, strict=True):
        found = tokens(text)
        assert (row.n_tokens, row.train_tokens) == (len(found), total)
        assert row.n_known == sum(token in counts for token in found)
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in found))


def test_a_phrase_of_rare_words_is_learnt(spark):
    words = rare_words(600)
    rng = random.Random(4)
    training = [" ".join(rng.sample(words, 40)) for _ in range(60)]
    # the added texts hold the same words equally often, once as a phrase and once apart
    one, two, other = words[100], words[300], words[200]
    texts = [f"{one} {two}", f"the {one} of {two}"]
    together = scores(spark, texts, training + [f"{one} {two}", f"{two} {other} {one}"])
    apart = scores(spark, texts, training + [f"{one} {other} {two}", f"{two} {one}"])
    assert together[0].base_score == pytest.approx(apart[0].base_score)
    assert together[0].score > apart[0].score + 0.5


def test_chances_within_a_class_sum_to_one():
    rng = np.random.default_rng(5)
    plain = rng.dirichlet(np.ones(50))
    names = (np.uint64(77) << word_contexts.TARGET_BITS) | np.arange(50, dtype=np.uint64)
    shard = word_contexts.Shard(plain)
    for _ in range(3):                              # the last 30 words never stood here
        shard.add(names[:20], rng.integers(1, 9, 20))
    assert (plain * 10 ** shard.changes(names)).sum() == pytest.approx(1)
    assert not shard.changes(names + (np.uint64(1) << word_contexts.TARGET_BITS)).any()
