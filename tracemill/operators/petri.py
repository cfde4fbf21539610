"""Object-centric Petri net discovery.

An inductive miner that splits the log itself. Spark reduces every log to how
often activities follow each other; the driver sees only these counts, whose
number depends on the activities, not on the events. From them it finds cuts:
exclusive choice, sequence, loop and parallel parts. The successions within
the parts of the first three follow from those of the whole, so only parallel
parts need their own logs: Spark then projects the events on each part, for
all object types at once, and the search goes on there. No step assumes
anything about a trace that its log does not show, so every net can replay
every sequence it was mined from. If nothing else splits a log, an activity that
occurs once in each of its traces becomes a parallel part, then traces are cut where they could end
and start again, and at last any order of the activities is allowed.

The per-type nets are merged on activities: a visible transition is shared by all
object types whose objects take part in it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators import discovery as disc
from tracemill.operators.sequence import with_neighbours, with_running_sum
from tracemill.session import cut_lineage

NET_SCHEMA = ("object_type string, kind string, id string, label string, source string, target string, "
              "is_variable boolean")
_BUCKET_EVENTS = 1 << 16


# --- directly-follows inductive miner on a small graph ------------------------------

def _components(nodes, linked):
    nodes = list(nodes)
    seen, comps = set(), []
    for n in nodes:
        if n in seen:
            continue
        stack, comp = [n], set()
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack.extend(y for y in nodes if y not in comp and linked(x, y))
        seen |= comp
        comps.append(comp)
    return comps


def _reach(nodes, edges):
    reach = {n: set() for n in nodes}
    for n in nodes:
        stack = [b for a, b in edges if a == n and b in nodes]
        while stack:
            x = stack.pop()
            if x not in reach[n]:
                reach[n].add(x)
                stack.extend(b for a, b in edges if a == x and b in nodes)
    return reach


def mine(acts, edges, starts, ends, log: "SubLog | None" = None, cuts=frozenset(), counted: bool = True):
    """Process tree of a directly-follows graph: ('act', a) | (op, [children]), op in xor, seq, and, loop.

    With a ``log``, parts that need their own events are left as ('log', number) and asked of it. ``cuts`` are the
    successions at which its traces have been cut, and ``counted`` tells whether each trace holds at most one piece.
    """
    acts = set(acts)
    edges = {(a, b) for a, b in edges if a in acts and b in acts}
    starts, ends = set(starts) & acts, set(ends) & acts

    def parts(groups, edges=edges, cuts=cuts, counted=counted):
        return [_sub(g, edges, starts, ends, log, cuts, counted) for g in groups]

    if not acts:
        return ("tau",)
    if len(acts) == 1:
        a = next(iter(acts))
        return ("loop", [("act", a), ("tau",)]) if (a, a) in edges else ("act", a)
    # exclusive choice: weakly connected components
    comps = _components(acts, lambda x, y: (x, y) in edges or (y, x) in edges)
    if len(comps) > 1:
        return ("xor", parts(comps))
    # sequence: strongly connected components ordered by reachability
    reach = _reach(acts, edges)
    sccs = _components(acts, lambda x, y: y in reach[x] and x in reach[y])
    if len(sccs) > 1:
        groups = _sequence_groups(sccs, reach)
        if len(groups) > 1:
            return ("seq", [("xor", [("tau",), part]) if skipped else part for part, skipped in zip(
                parts(groups), _skipped(groups, edges, starts, ends))])
    # parallel: components of the "not connected both ways" relation; x y x shows a loop rather than two parts
    par = _components(acts, lambda x, y: not ((x, y) in edges and (y, x) in edges)
                      or log is not None and frozenset((x, y)) in log.returns)
    if log:
        par = _with_both_ends(par, starts, ends)
    if len(par) > 1 and all(p & starts and p & ends for p in par):
        return ("and", log.project(acts, cuts, par) if log else [mine(p, edges, starts, ends) for p in par])
    # loop: body holds start and end activities, redo parts lead from ends back to starts
    body_nodes = starts | ends
    rest = acts - body_nodes
    inner = {(a, b) for a, b in edges if not (a in ends and b in starts)}
    body = set(body_nodes)
    for comp in _components(rest, lambda x, y: (x, y) in inner or (y, x) in inner):
        touches_body_inside = any((a in body and b in comp) or (a in comp and b in body)
                                  for a, b in inner if not (a in ends or b in starts))
        if touches_body_inside:
            body |= comp
    redo = acts - body
    again = {(a, b) for a, b in edges if a in ends and b in starts}
    if log and not redo:
        if not counted:
            return log.project(acts, cuts, [acts])[0]
        single = log.once_per_trace(acts, cuts)
        if single:
            return ("and", log.project(acts, cuts, [{single}, acts - {single}]))
    if redo:
        redo_parts = _components(redo, lambda x, y: (x, y) in edges or (y, x) in edges)
        return ("loop", parts([body, *redo_parts], counted=False))
    if again:
        return ("loop", [*parts([body], edges - again, cuts | again, False), ("tau",)])
    # flower model
    return ("loop", [("tau",), ("xor", [("act", a) for a in sorted(acts)])])


def _sub(nodes, edges, starts, ends, log=None, cuts=frozenset(), counted=True):
    inside = {(a, b) for a, b in edges if a in nodes and b in nodes}
    s = {b for a, b in edges if b in nodes and a not in nodes} | (starts & nodes)
    e = {a for a, b in edges if a in nodes and b not in nodes} | (ends & nodes)
    if not s:
        s = set(nodes)
    if not e:
        e = set(nodes)
    return mine(nodes, inside, s, e, log, cuts, counted)


def _with_both_ends(comps, starts, ends):
    """Components that lack a start or an end activity join another one."""
    whole = [c for c in comps if c & starts and c & ends]
    lacking = [c for c in comps if not (c & starts and c & ends)]
    joined = set().union(*lacking)
    if joined and not (joined & starts and joined & ends) and whole:
        joined |= whole.pop(0)
    return whole + [joined] * bool(joined)


def _sequence_groups(sccs, reach):
    """Parts in order: each reaches all later ones; components that do not reach each other share a part."""
    def apart(x, y):
        a, b = min(x), min(y)
        return b not in reach[a] and a not in reach[b]
    groups = [set().union(*part) for part in _components([frozenset(c) for c in sccs], apart)]
    return sorted(groups, key=lambda g: -len(reach[min(g)] - g))


def _skipped(groups, edges, starts, ends):
    """For each part of a sequence, whether some trace passes it by."""
    place = {a: i for i, g in enumerate(groups) for a in g}
    jumps = [(place[a], place[b]) for a, b in edges]
    jumps += [(-1, place[a]) for a in starts] + [(place[a], len(groups)) for a in ends]
    return [any(a < i < b for a, b in jumps) for i in range(len(groups))]


# --- logs of the parts -------------------------------------------------------------------

class SubLog:
    """What is known of one log: how often activities follow each other, and what is asked of its events."""

    def __init__(self, number: int, fresh, noise_threshold: float = 0.0):
        self.number, self._fresh, self._noise = number, fresh, noise_threshold
        self.follows: dict[tuple[str | None, str], int] = defaultdict(int)     # (None, a): a begins a trace
        self.ends: set[str] = set()
        self.returns: set[frozenset] = set()        # {x, y} that occur as x y x
        self.counts: dict[str, tuple[int, int]] = {}    # traces with an activity, and its most occurrences in one
        self.asked: list[tuple[set, frozenset, list[tuple[int, set]]]] = []

    def traces(self, acts, cuts) -> int:
        """Number of pieces that the activities and cuts leave of the traces."""
        return sum(n for (a, b), n in self.follows.items() if b in acts and (a not in acts or (a, b) in cuts))

    def once_per_trace(self, acts, cuts) -> str | None:
        wanted = (self.traces(acts, cuts), 1)
        return min((a for a in acts if self.counts[a] == wanted), default=None)

    def project(self, acts, cuts, parts) -> list[tuple]:
        """Ask for the events of each part, within the pieces of the traces that hold ``acts``."""
        numbered = [(next(self._fresh), part) for part in parts]
        self.asked.append((acts, cuts, numbered))
        return [("log", n) for n, _ in numbered]

    def tree(self):
        edges = filter_edges([(a, b, n) for (a, b), n in self.follows.items() if a is not None], self._noise)
        return mine(self.counts, edges, {b for a, b in self.follows if a is None}, self.ends, self)


def _described(log: DataFrame) -> DataFrame:
    """Events with the activities before and after them in their trace."""
    return with_neighbours(log, ["log", "trace"], ["position"], F.expr(f"position div {_BUCKET_EVENTS}"), ["activity"],
                           next_col="after", prev_col="before").select(
        "log", "trace", "position", "activity", F.col("before.activity").alias("before"),
        F.col("after.activity").alias("after"))


def _next_logs(spark, events: DataFrame, asked: list[tuple]) -> DataFrame:
    """Events of the parts that were asked for, cut into their pieces."""
    dealt = spark.createDataFrame(asked, "log int, before string, activity string, whole int, part int, begins int")
    known = events.select("log", "trace", "position", "activity", "before")
    found = known.join(F.broadcast(dealt), (known["log"] == dealt["log"]) & (known["activity"] == dealt["activity"])
                       & known["before"].eqNullSafe(dealt["before"])).select(
        F.col("part").alias("log"), F.concat_ws("/", "trace", "whole").alias("trace"), "position", known["activity"], "begins")
    pieces = with_running_sum(found, "trace", ["position"], F.expr(f"position div {_BUCKET_EVENTS}"), F.col("begins"), "piece")
    return pieces.select("log", F.concat_ws("/", "trace", "piece").alias("trace"), "position", "activity")


def mine_logs(events: DataFrame, noise_threshold: float = 0.0) -> dict[str, tuple]:
    """Process tree of every log. ``events`` has log, trace, position (long) and activity, positions being unique per trace.

    The trees can replay all traces if ``noise_threshold`` is 0.
    """
    spark, fresh = events.sparkSession, itertools.count()
    names = {r["log"]: next(fresh) for r in events.select("log").distinct().collect()}
    if not names:
        return {}
    numbers = spark.createDataFrame(list(names.items()), "log string, number int")
    log = events.join(F.broadcast(numbers), "log").select(F.col("number").alias("log"), "trace", "position", "activity")
    trees, optional = {}, {}
    while log is not None:
        log = cut_lineage(spark, _described(log))
        subs = {}
        for r in log.groupBy("log", "before", "activity", F.col("after").isNull().alias("ends"),
                             F.coalesce(F.col("before") == F.col("after"), F.lit(False)).alias("returns")).count().collect():
            sub = subs.setdefault(r["log"], SubLog(r["log"], fresh, noise_threshold))
            sub.follows[r["before"], r["activity"]] += r["count"]
            if r["ends"]:
                sub.ends.add(r["activity"])
            if r["returns"] and r["before"] != r["activity"]:
                sub.returns.add(frozenset((r["before"], r["activity"])))
        for r in log.groupBy("log", "trace", "activity").count().groupBy("log", "activity").agg(
                F.count("*").alias("traces"), F.max("count").alias("most")).collect():
            subs[r["log"]].counts[r["activity"]] = (r["traces"], r["most"])
        asked = []
        for number, sub in subs.items():
            tree = sub.tree()
            missing = number in optional and sub.traces(sub.counts, ()) < optional[number]
            trees[number] = ("xor", [("tau",), tree]) if missing else tree
            for whole, (acts, cuts, parts) in enumerate(sub.asked):
                part_of = {a: n for n, part in parts for a in part}
                optional |= {n: sub.traces(acts, cuts) for n, _ in parts}
                asked += [(number, a, b, whole, part_of[b], int(a not in acts or (a, b) in cuts))
                          for a, b in sub.follows if b in acts]
        log = _next_logs(spark, log, asked) if asked else None

    def filled(tree):
        if tree[0] == "log":
            return filled(trees[tree[1]])
        return (tree[0], [filled(x) for x in tree[1]]) if isinstance(tree[1:] and tree[1], list) else tree

    return {name: filled(("log", number)) for name, number in names.items()}


# --- process tree to Petri net -----------------------------------------------------------

def tree_to_net(tree, object_type: str):
    """Places, transitions and arcs of a workflow net with one source and one sink place."""
    places, transitions, arcs = [], [], []
    counter = itertools.count()

    def place():
        pid = f"{object_type}:p{next(counter)}"
        places.append(pid)
        return pid

    def silent():
        tid = f"{object_type}:tau{next(counter)}"
        transitions.append((tid, None))
        return tid

    def build(node, src, dst):
        kind = node[0]
        if kind in ("act", "tau"):
            tid = f"t:{node[1]}" if kind == "act" else silent()
            if kind == "act":
                transitions.append((tid, node[1]))
            arcs.extend([(src, tid), (tid, dst)])
        elif kind == "xor":
            for child in node[1]:
                build(child, src, dst)
        elif kind == "seq":
            cur = src
            for i, child in enumerate(node[1]):
                nxt = dst if i == len(node[1]) - 1 else place()
                build(child, cur, nxt)
                cur = nxt
        elif kind == "and":
            split, join = silent(), silent()
            arcs.extend([(src, split), (join, dst)])
            for child in node[1]:
                a, b = place(), place()
                arcs.extend([(split, a), (b, join)])
                build(child, a, b)
        elif kind == "loop":
            enter, leave = silent(), silent()
            p_in, p_out = place(), place()
            arcs.extend([(src, enter), (enter, p_in), (p_out, leave), (leave, dst)])
            build(node[1][0], p_in, p_out)
            for redo in node[1][1:]:
                build(redo, p_out, p_in)
    source, sink = place(), place()
    build(tree, source, sink)
    return source, sink, places, transitions, arcs


def filter_edges(edges: list[tuple[str, str, int]], noise_threshold: float) -> list[tuple[str, str]]:
    """Keep an edge when its count reaches ``noise_threshold`` times the source's strongest outgoing edge."""
    strongest: dict[str, int] = {}
    for a, _, n in edges:
        strongest[a] = max(strongest.get(a, 0), n)
    return [(a, b) for a, b, n in edges if n >= noise_threshold * strongest[a]]


def object_sequences(links: DataFrame) -> DataFrame:
    """(log, trace, position, activity) of the distinct activity sequences of each object type, one object for each.

    Objects are compared by the number of their events and two checksums of (position, activity), which add up over
    any split of a long object.
    """
    keys = links.select("object_type", "activity", "ocel_object_id", "ocel_event_id", *disc.OBJECT_ORDER[:3])
    events = cut_lineage(links.sparkSession, disc.object_positions(keys).select(
        F.col("object_type").alias("log"), F.col("ocel_object_id").alias("trace"), "position", "activity"))
    same = events.groupBy("log", "trace").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("position", "activity")).alias("x"),
        F.bit_xor(F.xxhash64("activity", "position")).alias("y"))
    return events.join(same.groupBy("log", "n", "x", "y").agg(F.min("trace").alias("trace")).select("log", "trace"),
                       ["log", "trace"], "left_semi")


def _net_rows(otype: str, tree: tuple, variable: dict[str, bool]) -> list[tuple]:
    source, sink, places, transitions, arcs = tree_to_net(tree, otype)
    labels = dict(transitions)
    rows = [(otype, "place", p, "source" if p == source else "sink" if p == sink else None, None, None, None)
            for p in places]
    rows += [(otype, "transition", t, lab, None, None, None) for t, lab in transitions]
    for a, b in arcs:
        lab = labels.get(b) or labels.get(a)
        rows.append((otype, "arc", f"{a}->{b}", lab, a, b, bool(variable.get(lab, False)) if lab else False))
    return rows


def discover_ocpn(links: DataFrame, variable_threshold: float = 0.9, noise_threshold: float = 0.0) -> DataFrame:
    """Object-centric Petri net as rows of places, transitions and arcs per object type.

    Visible transitions are named ``t:{activity}`` and therefore shared by the
    nets of all object types (the merge on activities); arcs touching a
    visible transition carry whether the activity has variable arcs for the type.
    ``noise_threshold`` (0 keeps every edge) drops directly-follows edges
    weaker than that fraction of their source's strongest edge before a log is
    split, which turns near-complete graphs into structured nets that leave out rare behaviour.
    """
    trees = mine_logs(object_sequences(links), noise_threshold)
    variable = defaultdict(dict)
    for r in disc.variable_arcs(links, variable_threshold).collect():
        variable[r.object_type][r.activity] = r.is_variable
    rows = [row for otype, tree in sorted(trees.items()) for row in _net_rows(otype, tree, variable[otype])]
    return links.sparkSession.createDataFrame(rows, NET_SCHEMA)
