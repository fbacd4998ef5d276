"""Fork networks: trace forks of forks back to their original repository.

Each fork event gives an edge parent -> child (the new fork).  A child keeps
the parent of its earliest fork event, so every repository has at most one
parent and the edges form a forest, possibly with cycles.  Roots are found
by pointer jumping: every round replaces each node's pointer with its
pointer's pointer and adds up the steps, so ``log2(depth)`` self-joins reach
the root.  A cycle is cut at its smallest name, which then acts as the root.
Lineage is cut with ``checkpoint()`` between rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fork_edges(staged: DataFrame) -> DataFrame:
    """``(child, parent)`` with the parent of each child's earliest fork event."""
    from activity_analytics.functions import json as J

    forks = staged.filter(F.col("type") == "ForkEvent").select(
        J.string_at(J.parse(F.col("repo")), "$.name").alias("parent"),
        F.regexp_extract(J.string_at(J.parse(F.col("payload")), "$.forkee.url"), r"/repos/(.*)$", 1).alias("child"),
        "created_at",
        "id",
    )
    forks = forks.filter(
        F.col("parent").isNotNull() & (F.col("child") != "") & F.col("child").isNotNull() & (F.col("parent") != F.col("child"))
    )
    first = forks.groupBy("child").agg(
        F.min(F.struct(F.col("created_at"), F.col("id"), F.col("parent"))).alias("_first")
    )
    return first.select("child", F.col("_first.parent").alias("parent"))


def _jump(state: DataFrame, rounds: int) -> DataFrame:
    """Pointer jumping: ``(node, ptr, dist, low)`` follows ``ptr`` for up to 2**rounds steps.

    ``ptr`` is NULL at a root; ``low`` is the smallest name on the path walked.
    Many nodes of a large network point at the same node, a hot join key;
    adaptive execution splits such a key's partition (skew join) or
    broadcasts the lookup side when it is small.  Rounds stop as soon as no
    pointer can move further.
    """
    for _ in range(rounds):
        nxt = state.select(
            F.col("node").alias("_n"), F.col("ptr").alias("_p"), F.col("dist").alias("_d"), F.col("low").alias("_l")
        )
        j = state.join(nxt, state["ptr"] == nxt["_n"], "left")
        moved = F.col("_n").isNotNull() & F.col("_p").isNotNull()
        state = j.select(
            "node",
            F.when(moved, F.col("_p")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moved, F.col("dist") + F.col("_d")).otherwise(F.col("dist")).alias("dist"),
            F.when(moved, F.least("low", "_l")).otherwise(F.least("low", F.coalesce("ptr", "low"))).alias("low"),
        ).checkpoint(eager=True)
        if state.filter(F.col("ptr").isNotNull()).join(
            state.filter(F.col("ptr").isNotNull()).select(F.col("node").alias("ptr")), "ptr", "left_semi"
        ).isEmpty():
            break
    return state


def fork_networks(edges: DataFrame) -> DataFrame:
    """``repo_name``, ``root``, ``depth`` and ``network_size`` for every repository in an edge."""
    nodes = edges.select(F.col("child").alias("node")).union(edges.select(F.col("parent").alias("node"))).distinct()
    base = nodes.join(edges, nodes["node"] == edges["child"], "left").select(
        "node",
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("dist"),
        F.least("node", F.coalesce("parent", "node")).alias("low"),
    ).checkpoint(eager=True)
    n = base.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)

    walked = _jump(base, rounds)
    # Nodes still pointing somewhere after 2**rounds >= n steps sit on or lead into a cycle;
    # the node reached is on the cycle and its walk's smallest name is the cycle's smallest name.
    stuck = walked.filter(F.col("ptr").isNotNull()).select(F.col("ptr").alias("_on_cycle"))
    cuts = (
        walked.join(stuck.distinct(), walked["node"] == F.col("_on_cycle"), "left_semi")
        .select(F.col("low").alias("cut"))
        .distinct()
    )
    cut_base = base.join(cuts, base["node"] == cuts["cut"], "left").select(
        "node",
        F.when(F.col("cut").isNotNull(), None).otherwise(F.col("ptr")).alias("ptr"),
        F.when(F.col("cut").isNotNull(), 0).otherwise(F.col("dist")).alias("dist"),
        "low",
    ).checkpoint(eager=True)
    final = _jump(cut_base, rounds)
    roots = final.select(
        F.col("node").alias("repo_name"),
        F.coalesce("ptr", "node").alias("root"),
        F.col("dist").cast("int").alias("depth"),
    )
    roots = roots.withColumn("root", F.when(F.col("depth") == 0, F.col("repo_name")).otherwise(F.col("root")))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("network_size"))
    return roots.join(sizes, "root").select("repo_name", "root", "depth", "network_size")
