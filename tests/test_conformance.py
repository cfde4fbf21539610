"""Fitness and precision of mined nets, compared with a plain search through the nets' markings."""

import itertools
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tracemill.operators import conformance
from tracemill.operators.conformance import pair_conformance
from tracemill.operators.petri import mine_logs, tree_to_net
from tracemill.plans import eventlog_plans


class PlainNet:
    """A Petri net that shows only some activities; a state is the set of markings it may have."""

    def __init__(self, tree, shown):
        self.source, self.sink, _, transitions, arcs = tree_to_net(tree, "x")
        self.labels = {t: label if label in shown else None for t, label in transitions}
        self.takes, self.puts, self.shown = defaultdict(list), defaultdict(list), shown
        for a, b in arcs:
            self.takes[b].append(a) if b in self.labels else self.puts[a].append(b)
        self.words = {}

    def fire(self, marking, wanted):
        for t, label in self.labels.items():
            left = list(marking)
            if label == wanted and all(p in left and not left.remove(p) for p in self.takes[t]):
                yield tuple(sorted(left + self.puts[t]))

    def settled(self, markings):
        seen, todo = set(), list(markings)
        while todo:
            marking = todo.pop()
            if marking not in seen:
                seen.add(marking)
                todo += self.fire(marking, None)
        return frozenset(seen)

    def step(self, state, letter):
        return self.settled(m for old in state for m in self.fire(old, letter))

    def futures(self, state, length):
        """All words of at most ``length`` letters that may follow; they tell the states of small nets apart."""
        if (state, length) not in self.words:
            found = {""} if (self.sink,) in state else set()
            for letter in self.shown if length else "":
                after = self.step(state, letter)
                found |= {letter + word for word in self.futures(after, length - 1)} if after else set()
            self.words[state, length] = frozenset(found)
        return self.words[state, length]


def plain_figures(log, tree):
    acts = sorted(set("".join(log)))
    figures = []
    for pair in list(itertools.combinations(acts, 2)) or [tuple(acts)]:
        words = {"".join(a for a in trace if a in pair) for trace in log}
        net, points = PlainNet(tree, pair), set()
        for word in words:
            state = net.settled([(net.source,)])
            for i in range(len(word) + 1):
                if not state:
                    break
                rest = frozenset(w[i:] for w in words if w.startswith(word[:i]))
                points.add((rest, net.futures(state, 7)))
                state = net.step(state, word[i]) if i < len(word) else state
        steps = [({w[:1] for w in log_words}, {w[:1] for w in net_words}) for log_words, net_words in points]
        both = sum(len(a & b) for a, b in steps)
        figures.append((both / sum(len(a) for a, _ in steps), both / sum(len(b) for _, b in steps)))
    return tuple(sum(f) / len(figures) for f in zip(*figures))


def events_of(spark, logs):
    rows = [(name, f"{name}:{t}", i, a) for name, log in logs.items() for t, trace in enumerate(log)
            for i, a in enumerate(trace)]
    return spark.createDataFrame(rows, "log string, trace string, position long, activity string")


def figures_of(frame):
    return {r["log"]: (r["fitness"], r["precision"]) for r in frame.collect()}


def act(*names):
    return [("act", a) for a in names]


def test_worked_examples(spark):
    trees = {"wide": ("and", act("a", "b")), "exact": ("seq", act("a", "b")), "narrow": ("seq", act("a", "b")),
             "alone": ("loop", [("act", "a"), ("tau",)])}
    logs = {"wide": ["ab"], "exact": ["ab", "ab"], "narrow": ["ab", "ba"], "alone": ["a", "aa"]}
    assert figures_of(pair_conformance(events_of(spark, logs), trees)) == {
        "wide": (1, 3 / 4), "exact": (1, 1), "narrow": (3 / 4, 1), "alone": (1, 4 / 5)}


@pytest.mark.parametrize("piece_events", [1 << 16, 2])
def test_random_logs_match_plain_search(spark, piece_events):
    """Sequences that travel in pieces of two events give the same figures as whole ones."""
    rng = random.Random(11)
    logs = {f"log {i}": ["".join(rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(1, 6)))
                         for _ in range(rng.randint(1, 4))] for i in range(150)}
    events = events_of(spark, logs)
    trees = mine_logs(events)
    # a third of the logs meets the tree of another one with the same activities, which need not fit
    for name, log in list(logs.items())[::3]:
        trees[name] = next(trees[other] for other in reversed(logs) if set("".join(logs[other])) == set("".join(log)))
    found = figures_of(pair_conformance(events, trees, piece_events))
    assert found.keys() == logs.keys()
    for name, log in logs.items():
        assert found[name] == pytest.approx(plain_figures(log, trees[name])), (log, trees[name])
    assert any(fitness < 1 for fitness, _ in found.values())


def test_mined_nets_fit_their_log(spark, odd):
    rows = eventlog_plans.run_net_conformance(spark, odd).collect()
    assert len(rows) > 5
    assert all(r.fitness == 1 and 0 < r.precision <= 1 for r in rows)


def test_sequences_that_look_alike_are_followed_once(monkeypatch):
    monkeypatch.setattr(conformance, "_OUT_ROWS", 1)
    nets = {"log": conformance.pair_automata(("seq", [("act", "a"), ("act", "b"), ("loop", [("act", "c"), ("tau",)])]))}
    rows = [{"log": "log", "steps": ["a", "b"] + ["c"] * n, "context": None, "last": None} for n in (1, 2, 3)]
    found = [tuple(r.values()) for batch in conformance._points(iter([pa.RecordBatch.from_pylist(rows)]), nets)
             for r in batch.to_pylist()]
    assert len([r for r in found if r[1] == 0]) == 3    # a, b and the end
    assert len(found) == len(set(found))


def test_letters_do_not_depend_on_the_number_of_activities():
    steps = [f"act {k * k % 300}" for k in range(900)]
    pairs = [(("act 0", "act 1"), []), (("act 4", "none"), []), (("none", "act 9"), []), (("none",), [])]
    for some in (steps[:100], steps, steps + [f"other {k}" for k in range(300)]):
        assert [list(letters) for _, _, letters in conformance._letters(some, pairs)] == [
            [pair.index(s) for s in some if s in pair] for pair, _ in pairs]
