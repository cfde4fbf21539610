"""Petri net discovery: known graphs are rediscovered and every net is a sound-looking workflow net."""

import random
from collections import defaultdict

from tracemill.operators.petri import mine, mine_logs, tree_to_net
from tracemill.plans import eventlog_plans


def test_known_graphs():
    assert mine("abc", [("a", "b"), ("b", "c")], "a", "c") == ("seq", [("act", "a"), ("act", "b"), ("act", "c")])
    par = mine("abcd", [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("b", "c"), ("c", "b")], "a", "d")
    assert par[0] == "seq" and par[1][1][0] == "and"
    xor = mine("abcd", [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")], "a", "d")
    assert xor[1][1][0] == "xor"
    assert mine("a", [("a", "a")], "a", "a")[0] == "loop"


def workflow_net_ok(source, sink, places, transitions, arcs):
    ins, outs = defaultdict(set), defaultdict(set)
    for a, b in arcs:
        outs[a].add(b)
        ins[b].add(a)
    if ins[source] or outs[sink]:
        return False
    # every node lies on a path from the source to the sink
    def reach(start, nxt):
        seen, stack = set(), [start]
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(nxt[x])
        return seen
    nodes = set(places) | {t for t, _ in transitions}
    return nodes <= reach(source, outs) and nodes <= reach(sink, ins)


def test_nets_are_workflow_nets():
    for acts, edges, s, e in [("abc", [("a", "b"), ("b", "c")], "a", "c"),
                              ("abcd", [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("b", "c"), ("c", "b")],
                               "a", "d"),
                              ("abcde", [("a", "b"), ("b", "c"), ("c", "b"), ("b", "d"), ("c", "d"), ("d", "e")],
                               "a", "e")]:
        assert workflow_net_ok(*tree_to_net(mine(acts, edges, s, e), "x"))


def test_discovery_on_log(spark, sf001):
    net = eventlog_plans.run_ocpn_discovery(spark, sf001)
    rows = net.collect()
    types = {r.object_type for r in rows}
    assert {"order_agent", "user", "prompt"} <= types
    by_type = defaultdict(list)
    for r in rows:
        by_type[r.object_type].append(r)
    for otype, rs in by_type.items():
        places = [r.id for r in rs if r.kind == "place"]
        source = [r.id for r in rs if r.kind == "place" and r.label == "source"]
        sink = [r.id for r in rs if r.kind == "place" and r.label == "sink"]
        transitions = [(r.id, r.label) for r in rs if r.kind == "transition"]
        arcs = [(r.source, r.target) for r in rs if r.kind == "arc"]
        assert len(source) == 1 and len(sink) == 1
        assert workflow_net_ok(source[0], sink[0], places, transitions, arcs), otype
    # visible transitions are shared across object types (merged on activities)
    shared = defaultdict(set)
    for r in rows:
        if r.kind == "transition" and r.label:
            shared[r.id].add(r.object_type)
    assert any(len(v) > 1 for v in shared.values())


def test_noise_filter_keeps_strong_edges():
    from tracemill.operators.petri import filter_edges
    edges = [("a", "b", 100), ("a", "c", 5), ("b", "c", 10), ("c", "a", 1)]
    assert filter_edges(edges, 0.0) == [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a")]
    assert filter_edges(edges, 0.2) == [("a", "b"), ("b", "c"), ("c", "a")]


def test_noise_filtered_nets_are_workflow_nets(spark, sf001):
    net = eventlog_plans.run_ocpn_discovery(spark, sf001, noise_threshold=0.2).collect()
    by_type = defaultdict(list)
    for r in net:
        by_type[r.object_type].append(r)
    for otype, rs in by_type.items():
        source = [r.id for r in rs if r.kind == "place" and r.label == "source"][0]
        sink = [r.id for r in rs if r.kind == "place" and r.label == "sink"][0]
        assert workflow_net_ok(source, sink, [r.id for r in rs if r.kind == "place"],
                               [(r.id, r.label) for r in rs if r.kind == "transition"],
                               [(r.source, r.target) for r in rs if r.kind == "arc"]), otype


def replays(net, trace):
    """Whether the net can fire the trace's activities in order, from the source place to the sink place."""
    source, sink, _, transitions, arcs = net
    takes, puts = defaultdict(list), defaultdict(list)
    labels = dict(transitions)
    for a, b in arcs:
        if b in labels:
            takes[b].append(a)
        else:
            puts[a].append(b)
    seen, todo = set(), [((source,), 0)]
    while todo:
        state = todo.pop()
        if state in seen:
            continue
        seen.add(state)
        marked, done = state
        if marked == (sink,) and done == len(trace):
            return True
        for t, label in transitions:
            if label is None or done < len(trace) and label == trace[done]:
                left = list(marked)
                if all(p in left and not left.remove(p) for p in takes[t]):
                    todo.append((tuple(sorted(left + puts[t])), done + (label is not None)))
    return False


def test_nets_replay_their_log():
    logs = [["abc", "ac"], ["ab", "b"], ["ab", "a"], ["abd", "acd", "ad"], ["a", "aa", "aaa"], ["ab", "abab"],
            ["ab", "abcab"], ["abcd", "acbd"], ["abcde", "acbde", "ae"], ["abce", "abcbce", "ade"],
            ["xacy", "axcy", "acxy"], ["abcdf", "abdf", "aedf", "f"], ["a", "b", "cd", "d"]]
    for log in logs:
        edges = {pair for t in log for pair in zip(t, t[1:])}
        net = tree_to_net(mine(set("".join(log)), edges, {t[0] for t in log}, {t[-1] for t in log}), "x")
        assert workflow_net_ok(*net), log
        assert all(replays(net, t) for t in log), log
    strict = tree_to_net(mine("abc", [("a", "b"), ("b", "c")], "a", "c"), "x")
    assert not replays(strict, "ac") and not replays(strict, "ab")


def test_nets_replay_thousands_of_random_logs(spark):
    """Every small log is one object type here, so that one run mines them all."""
    rng = random.Random(5)
    logs = {"fixed": ["a", "bab"]}
    while len(logs) < 3000:
        letters = "abcde"[:rng.randint(1, 5)]
        logs[f"log {len(logs)}"] = ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(rng.randint(1, 4))]
    rows = [(name, f"{name}:{t}", i, a) for name, log in logs.items() for t, trace in enumerate(log)
            for i, a in enumerate(trace)]
    trees = mine_logs(spark.createDataFrame(rows, "log string, trace string, position long, activity string"))
    assert trees.keys() == logs.keys()
    for name, log in logs.items():
        net = tree_to_net(trees[name], "x")
        assert workflow_net_ok(*net), log
        assert all(replays(net, t) for t in log), (log, trees[name])


def test_structured_behaviour_is_found_again(spark):
    """Logs that show a process's successions give back a net that allows nothing else."""
    logs = {
        "sequence": (["abc"], ["ac", "ab", "abcc"]),
        "skip": (["abc", "ac"], ["ab", "abbc"]),
        "parallel": (["xaby", "xbay"], ["xay", "xabay", "xy"]),
        "loop beside": (["cab" + "a", "acba", "abca", "abac", "ca", "ac", "cababa"], ["aca", "cabb", "abab", "c"]),
        "parallel in loop": (["abrba", "bar" + "ab", "ab", "ba"], ["aab", "abr", "arb"]),
        "once each": (["a", "bab"], ["aa", "bb", "ba" + "a"]),
    }
    rows = [(name, f"{name}:{t}", i, a) for name, (log, _) in logs.items() for t, trace in enumerate(log)
            for i, a in enumerate(trace)]
    trees = mine_logs(spark.createDataFrame(rows, "log string, trace string, position long, activity string"))
    for name, (log, foreign) in logs.items():
        net = tree_to_net(trees[name], "x")
        assert all(replays(net, t) for t in log), (name, trees[name])
        assert not any(replays(net, t) for t in foreign), (name, trees[name])
