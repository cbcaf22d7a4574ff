"""Mix documents from sources to target token counts by minimum-cost flow.

Documents are aggregated by membership pattern (the set of sources that they
belong to). Each pattern offers its tokens up to ``max_copies`` times, and every
further copy costs more. The cheapest flow that fills the source quotas says
how often each pattern's tokens are taken. Documents then follow in a seeded
order that depends on their ids alone, so reruns agree.

Null texts have size 0 and are never taken. A null source is a source of its own. Whole
documents are taken, but the last one of a pattern's order only up to the words still missing.
Ids are expected to be unique; other columns pass through unless they clash with
the added ones, which replace them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewx.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Seeded positions are first counted in this many ranges, then ranked within one.
RANGES = 4096


def shared_targets(sizes: dict, weights: Iterable[float] = (5, 2, 1), max_copies: int = 3) -> dict:
    """Share all tokens among sources by weight, none above ``max_copies`` times its size.

    Weights repeat over the sources in code-point order, null last. What a
    capped source can't take is shared among the others.
    """
    weights = list(weights)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    open_sources, left, targets = [s for s in order if sizes[s]], float(sum(sizes.values())), dict.fromkeys(order, 0.0)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > max_copies * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        for source in full:
            targets[source] = float(max_copies * sizes[source])
            left -= targets[source]
            open_sources.remove(source)
    return targets


def cheapest_flow(patterns: dict, targets: dict, max_copies: int = 3) -> dict:
    """Tokens that each pattern gives to each of its sources: {(pattern, source): tokens}.

    ``patterns`` maps a tuple of sources to its tokens. The n-th copy of a token costs n,
    so repeats are spread before any pattern is repeated more. Cheapest paths are
    augmented until no quota can be filled further.
    """
    room = {("start", ("p", p), n): float(size) for p, size in patterns.items() for n in range(max_copies)}
    cost = {arc: arc[2] for arc in room}
    room |= {(("p", p), ("s", s), 0): float("inf") for p in patterns for s in p}
    room |= {(("s", s), "end", 0): float(t) for s, t in targets.items()}
    cost |= {arc: 0 for arc in room if arc not in cost}
    flow = dict.fromkeys(room, 0.0)
    while True:
        steps = [(a, b, arc, cost[arc], 1) for arc in room for a, b in [arc[:2]] if room[arc] - flow[arc] > 1e-6]
        steps += [(b, a, arc, -cost[arc], -1) for arc in room for a, b in [arc[:2]] if flow[arc] > 1e-6]
        reached, changed = {"start": (0, None)}, True
        while changed:
            changed = False
            for a, b, arc, price, sign in steps:
                if a in reached and reached[a][0] + price < reached.get(b, (float("inf"),))[0]:
                    reached[b], changed = (reached[a][0] + price, (a, arc, sign)), True
        if "end" not in reached:
            return {(a[1], b[1]): f for (a, b, _), f in flow.items() if f > 0 and b != "end" and a != "start"}
        path, node = [], "end"
        while node != "start":
            node, arc, sign = reached[node][1]
            path.append((arc, sign))
        amount = min(room[arc] - flow[arc] if sign > 0 else flow[arc] for arc, sign in path)
        for arc, sign in path:
            flow[arc] += sign * amount


def mix_sources(docs: DataFrame, weights: Iterable[float] = (5, 2, 1), max_copies: int = 3, seed: int = 3,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The words that the mix takes of each document: doc_id, members, size and taken, with source columns.

    ``source`` may hold one source or an array of them; for arrays, source_size and target
    are the sums over the document's sources. The number of sources and patterns must be small enough for
    the driver; documents never reach it.
    """
    members = F.col(source) if docs.schema[source].dataType.typeName() == "array" else F.array(F.col(source))
    sized = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.array_sort(F.array_distinct(members)).alias("members"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("pattern", F.to_json(F.struct("members")))
        .withColumn("position", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("range", F.shiftrightunsigned("position", 52).cast("int")), "sizes")
    ranges = stored(sized.groupBy("pattern", "range").agg(F.first("members").alias("members"), F.sum("size").alias("size")), "ranges")
    patterns = {r.pattern: r for r in ranges.groupBy("pattern").agg(F.first("members").alias("members"),
                                                                   F.sum("size").alias("size")).collect()}
    sizes: dict = {}
    for row in patterns.values():
        for name in row.members:
            sizes[name] = sizes.get(name, 0) + row["size"]
    targets = shared_targets(sizes, weights, max_copies)
    taken = dict.fromkeys(patterns, 0.0)
    names = {tuple(row.members): key for key, row in patterns.items()}
    flow = cheapest_flow({tuple(row.members): row["size"] for row in patterns.values()}, targets, max_copies)
    for (members_of, _), tokens in flow.items():
        taken[names[members_of]] += tokens
    plan = []
    for key, row in patterns.items():
        size = row["size"] or 1
        copies = min(max_copies, int(taken[key] // size))
        plan.append((key, copies, round(taken[key] - copies * size) if copies < max_copies else 0,
                     sum(sizes[m] for m in row.members), float(sum(targets[m] for m in row.members))))
    plan = docs.sparkSession.createDataFrame(
        plan, "pattern string, copies long, extra long, source_size long, target double") if plan else \
        docs.sparkSession.createDataFrame([], "pattern string, copies long, extra long, source_size long, target double")
    # The range of positions in which a pattern's extra tokens end.
    before = F.sum("size").over(Window.partitionBy("pattern").orderBy("range")) - F.col("size")
    last = (ranges.withColumn("before", before).join(F.broadcast(plan), "pattern")
            .filter((F.col("before") <= F.col("extra"))).groupBy("pattern")
            .agg(F.max("range").alias("last"), F.max("before").alias("before")))
    rows = sized.join(F.broadcast(plan.join(last, "pattern", "left")), "pattern", "left")
    whole = rows.filter("range <> last").withColumn("more", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(F.lit(0)))
    order = Window.partitionBy("pattern").orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ended = rows.filter("range = last").withColumn("more", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("extra") - F.col("before") - F.coalesce(F.sum("size").over(order), F.lit(0)))))
    return whole.unionByName(ended).select(
        "doc_id", "members", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("more")).cast("long").alias("taken"))
