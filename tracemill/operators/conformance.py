"""How well process trees fit the logs they were mined from, and how much they allow beyond them.

Two activities of an object type are looked at together at a time, all others being left out of the log's sequences
and of the tree. What remains of the tree is a small automaton. What remains of the log is an automaton too, but one
that grows with its sequences, so Spark finds its states: two points in a log are the same state if the same
continuations follow them. Every step of every sequence becomes a row with checksums of what came before and what
follows; the continuations of a point are then one aggregate. Long sequences travel in pieces: a small summary of
each piece tells the others what lies before and behind them, so no task holds a whole one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

_PIECE_EVENTS = 1 << 16
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687
_STOP = 2       # the step of ending a sequence; 0 and 1 are the pair's activities
_DEAD = -1      # where a sequence is that the tree does not allow
_OUT_ROWS = 100_000
_KNOWN_BYTES = 1 << 26      # of sequences of two activities that a task remembers


# --- automaton of a tree for two activities ------------------------------------------------
# Expressions: ("act", letter), ("seq", ...), ("xor", ...), ("and", ...) and ("star", x); an empty seq is the empty word.

_EMPTY = ("seq",)


def _seq(parts: Iterable[tuple]) -> tuple:
    flat = [x for p in parts for x in (p[1:] if p[0] == "seq" else [p])]
    return flat[0] if len(flat) == 1 else ("seq", *flat)


def _xor(parts: Iterable[tuple]) -> tuple:
    distinct = list(dict.fromkeys(parts))
    return distinct[0] if len(distinct) == 1 else ("xor", *distinct)


def _and(parts: Iterable[tuple]) -> tuple:
    busy = [p for p in parts if p != _EMPTY]
    return ("and", *busy) if len(busy) > 1 else busy[0] if busy else _EMPTY


def seen_by(tree: tuple, pair: tuple[str, ...]) -> tuple:
    """The process tree as an expression over the activities of ``pair`` alone."""
    if tree[0] in ("act", "tau"):
        return ("act", pair.index(tree[1])) if tree[0] == "act" and tree[1] in pair else _EMPTY
    parts = [seen_by(child, pair) for child in tree[1]]
    if tree[0] != "loop":
        return {"seq": _seq, "xor": _xor, "and": _and}[tree[0]](parts)
    again = _xor(_seq([redo, parts[0]]) for redo in parts[1:])
    return _seq([parts[0], _EMPTY if again == _EMPTY else ("star", again)])


def _may_stop(x: tuple) -> bool:
    return x[0] == "star" or x[0] != "act" and (any if x[0] == "xor" else all)(map(_may_stop, x[1:]))


def _after(x: tuple, letter: int) -> set[tuple]:
    """Expressions that together describe what may follow ``letter`` at the start of ``x``."""
    kind, parts = x[0], x[1:]
    if kind == "act":
        return {_EMPTY} if parts[0] == letter else set()
    if kind == "star":
        return {_seq([rest, x]) for rest in _after(parts[0], letter)}
    if kind == "xor":
        return set().union(*(_after(p, letter) for p in parts))
    found = set()
    for i, part in enumerate(parts):
        if kind == "and":
            found |= {_and([*parts[:i], rest, *parts[i + 1:]]) for rest in _after(part, letter)}
        else:
            found |= {_seq([rest, *parts[i + 1:]]) for rest in _after(part, letter)}
            if not _may_stop(part):
                break
    return found


def automaton(x: tuple) -> list[tuple[int, int, bool]]:
    """Smallest automaton of an expression: per state the states after letters 0 and 1, and whether it may stop there."""
    start = frozenset([x])
    moves, todo = {}, [start]
    while todo:
        state = todo.pop()
        if state not in moves:
            moves[state] = [frozenset().union(*(_after(y, letter) for y in state)) for letter in (0, 1)]
            todo += [after for after in moves[state] if after]
    kind = {state: any(map(_may_stop, state)) for state in moves}
    while True:
        # states stay together while the same steps lead to states that are together
        told = {s: (kind[s], *(kind[after] if after else None for after in moves[s])) for s in moves}
        numbers = {t: i for i, t in enumerate(dict.fromkeys(told.values()))}
        if len(numbers) == len(set(kind.values())):
            break
        kind = {s: numbers[told[s]] for s in moves}
    order = {k: i for i, k in enumerate(dict.fromkeys([kind[start], *kind.values()]))}
    states = {order[kind[s]]: (*(order[kind[after]] if after else _DEAD for after in moves[s]), any(map(_may_stop, s)))
              for s in moves}
    return [states[i] for i in range(len(states))]


def pair_automata(tree: tuple) -> list[tuple[tuple[str, ...], list]]:
    """Every pair of a tree's activities, or its only activity, with the automaton that the tree leaves of it."""
    def activities(node):
        return {node[1]} if node[0] == "act" else set() if node[0] == "tau" else set().union(*map(activities, node[1]))
    acts = sorted(activities(tree))
    known = {}
    pairs = list(itertools.combinations(acts, 2)) or [tuple(acts)]
    for pair in pairs:
        x = seen_by(tree, pair)
        if x not in known:
            known[x] = automaton(x)
    return [(pair, known[seen_by(tree, pair)]) for pair in pairs]


# --- points of a log -------------------------------------------------------------------------

def _letters(steps: list[str], pairs: list) -> Iterator[tuple[int, list, bytes]]:
    """For each pair its number, its automaton and its letters among the steps."""
    codes = {activity: k for k, activity in enumerate(dict.fromkeys(steps))}
    if len(codes) > 256:
        for number, (pair, states) in enumerate(pairs):
            yield number, states, bytes(pair.index(activity) for activity in steps if activity in pair)
        return
    coded, every = bytes(codes[activity] for activity in steps), bytes(range(len(codes)))
    for number, (pair, states) in enumerate(pairs):
        own = {codes[activity]: letter for letter, activity in enumerate(pair) if activity in codes}
        letters = b""
        if own:
            told = bytes(own.get(code, 0) for code in every).ljust(256)
            letters = coded.translate(told, every.translate(None, bytes(own)))
        yield number, states, letters


def _walk(states: list, state: int, letters: bytes) -> int:
    for letter in letters:
        if state == _DEAD:
            break
        state = states[state][letter]
    return state


def _checksum(letters: Iterable[int], start: int = 0) -> int:
    for letter in letters:
        start = (start * _BASE + letter + 1) % _PRIME
    return start


_SUMMARY = "array<struct<n: long, before: long, behind: long, moves: array<int>>>"
_CONTEXT = "array<struct<before: long, state: int, behind: long>>"
_POINTS = pa.schema([("log", pa.string()), ("pair", pa.int32()), ("state", pa.int32()), ("allowed", pa.int32()),
                     ("before", pa.int64()), ("behind", pa.int64()), ("step", pa.int32())])


def _summaries(batches: Iterator[pa.RecordBatch], nets: dict) -> Iterator[pa.RecordBatch]:
    """What a piece does to each pair: its length, its checksums in both directions and where it leads from each state."""
    for batch in batches:
        told = [[{"n": len(letters), "before": _checksum(letters), "behind": _checksum(reversed(letters)),
                  "moves": [_walk(states, s, letters) for s in range(len(states))]}
                 for _, states, letters in _letters(row["steps"], nets[row["log"]])] for row in batch.to_pylist()]
        kind = pa.list_(pa.struct([("n", pa.int64()), ("before", pa.int64()), ("behind", pa.int64()),
                                   ("moves", pa.list_(pa.int32()))]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("log", "trace", "piece")), pa.array(told, kind)],
                                         names=["log", "trace", "piece", "told"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies before and behind each piece of a sequence, from the summaries of all its pieces."""
    kind = pa.schema([("log", pa.string()), ("trace", pa.string()), ("piece", pa.int64()), ("last", pa.bool_()),
                      ("context", pa.list_(pa.struct([("before", pa.int64()), ("state", pa.int32()),
                                                      ("behind", pa.int64())])))])
    for batch in batches:
        for row in batch.to_pylist():
            pieces = row["pieces"]
            context = [[] for _ in pieces]
            for told in zip(*(p["told"] for p in pieces)):
                before, state = 0, 0
                for place, t in zip(context, told):
                    place.append({"before": before, "state": state})
                    before = (before * pow(_BASE, t["n"], _PRIME) + t["before"]) % _PRIME
                    state = _DEAD if state == _DEAD else t["moves"][state]
                behind = _checksum([_STOP])
                for place, t in zip(reversed(context), reversed(told)):
                    place[-1]["behind"] = behind
                    behind = (behind * pow(_BASE, t["n"], _PRIME) + t["behind"]) % _PRIME
            yield pa.RecordBatch.from_pylist(
                [{"log": row["log"], "trace": row["trace"], "piece": p["piece"], "last": p is pieces[-1], "context": c}
                 for p, c in zip(pieces, context)], kind)


def _points(batches: Iterator[pa.RecordBatch], nets: dict) -> Iterator[pa.RecordBatch]:
    """One row for each step that a sequence takes where the tree can follow it, with few repeats.

    Many sequences look alike once all but two activities are left out; a task follows each of those once.
    """
    alone = {"before": 0, "state": 0, "behind": _checksum([_STOP])}
    allowed = {log: [[sum(1 << i for i, after in enumerate(moves) if after != _DEAD) | stops << _STOP for *moves, stops in states]
                     for _, states in pairs] for log, pairs in nets.items()}
    found: list[list] = [[] for _ in _POINTS]
    known, size = set(), 0

    def packed():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, _POINTS)], schema=_POINTS)

    for batch in batches:
        for row in batch.to_pylist():
            log = row["log"]
            for number, states, letters in _letters(row["steps"], nets[log]):
                if not row["context"]:
                    if (key := (log, number, letters)) in known:
                        continue
                    if size > _KNOWN_BYTES:
                        known.clear()
                        size = 0
                    known.add(key)
                    size += len(letters) + 200
                place = row["context"][number] if row["context"] else alone
                behind = [place["behind"]]
                for letter in reversed(letters):
                    behind.append((behind[-1] * _BASE + letter + 1) % _PRIME)
                steps = letters + bytes([_STOP]) if row["last"] is not False else letters
                before, state, came, reached = place["before"], place["state"], [], []
                for step in steps:
                    if state == _DEAD:
                        break
                    came.append(before)
                    reached.append(state)
                    if step != _STOP:
                        before, state = (before * _BASE + step + 1) % _PRIME, states[state][step]
                n = len(reached)
                for column, values in zip(found, [[log] * n, [number] * n, reached, [allowed[log][number][s] for s in reached],
                                                  came, behind[::-1][:n], [1 << step for step in steps[:n]]]):
                    column += values
                if len(found[0]) >= _OUT_ROWS:
                    yield packed()
                    for column in found:
                        column.clear()
    yield packed()


def pair_conformance(events: DataFrame, trees: dict[str, tuple], piece_events: int = _PIECE_EVENTS) -> DataFrame:
    """Fitness and precision of each log's tree: log, fitness, precision.

    ``events`` has log, trace, position (long, unique per trace) and activity. Both figures are means over the pairs of
    the tree's activities. For a pair they compare the steps that are possible at all points which the log and the tree
    reach alike: the share of the log's steps that the tree allows, and the share of the tree's steps that the log
    shows. Repeated sequences change nothing. A log without events has no row.
    """
    spark = events.sparkSession
    nets = {log: pair_automata(tree) for log, tree in trees.items()}
    pieces = cut_lineage(spark, events.groupBy("log", "trace", F.expr(f"position div {piece_events}").alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("position", "activity"))).alias("steps")).withColumn(
        "steps", F.col("steps.activity")))
    split = pieces.groupBy("log", "trace").agg(F.count("*").alias("n")).where("n > 1")
    told = pieces.join(split, ["log", "trace"], "left_semi").select("log", "trace", "piece", "steps").mapInArrow(
        lambda batches: _summaries(batches, nets), f"log string, trace string, piece long, told {_SUMMARY}")
    context = told.groupBy("log", "trace").agg(F.sort_array(F.collect_list(F.struct("piece", "told"))).alias("pieces")).mapInArrow(
        _contexts, f"log string, trace string, piece long, last boolean, context {_CONTEXT}")
    steps = pieces.join(context, ["log", "trace", "piece"], "left").mapInArrow(
        lambda batches: _points(batches, nets),
        "log string, pair int, state int, allowed int, before long, behind long, step int").distinct()
    # the continuations of a point, as two checksums of their set
    points = steps.groupBy("log", "pair", "state", "allowed", "before").agg(
        F.bit_xor(F.xxhash64("behind")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "behind")).alias("y"),
        F.bit_or("step").alias("seen")).drop("before").distinct()
    both = F.sum(F.bit_count(F.col("seen").bitwiseAND(F.col("allowed"))))
    return points.groupBy("log", "pair").agg(
        (both / F.sum(F.bit_count("seen"))).alias("fitness"), (both / F.sum(F.bit_count("allowed"))).alias("precision")).groupBy(
        "log").agg(F.avg("fitness").alias("fitness"), F.avg("precision").alias("precision"))
