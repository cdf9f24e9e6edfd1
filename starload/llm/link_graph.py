"""Compute host trust and distrust scores with personalised PageRank, using only DataFrame functions.

Trust propagates from trusted seeds along outgoing links (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backwards from blocked seeds to the hosts that link to them (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006). Both random walks are computed together, on a graph with one node per (walk, host) pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import is_non_blank
from starload.operators.columns import stack
from starload.operators.groups import with_group_totals
from starload.session import checkpoint

WALKS = ("trust", "distrust")
# Hosts with more edges than this are salted across several tasks to avoid skew.
EDGES_PER_SALT = 50_000

_STEPS_PER_CHECKPOINT = 5


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host in the graph or the seeds.

    ``edges`` has ``source``, ``target`` and ``weight``. Weights of duplicate edges are summed; self-loops and edges
    with a blank endpoint or a non-positive weight are dropped. ``seeds`` has ``host`` and its ``trust`` and
    ``distrust`` weights, with null treated as 0. A walk that reaches a dangling node restarts at the seeds. Each score
    is normalised to a mean of 1 across hosts, or is 0 for all hosts if its walk has no seeds.
    """
    transitions = _build_transitions(edges)
    initial = stack(
        seeds,
        [
            {"node": _node(walk, "host"), "score": F.col(walk).cast("double")}
            for walk in WALKS
        ],
    )
    initial = initial.where(is_non_blank("node.host")).withColumn(
        "score", F.greatest("score", F.lit(0.0))
    )
    initial = checkpoint(_sum_scores(initial, transitions.select("node", "salts")))

    scores = initial
    for step in range(1, steps + 1):
        salted = scores.where(F.col("score") > 0).withColumn(
            "salt", F.explode(F.sequence(F.lit(1), "salts"))
        )
        contributions = salted.join(transitions, ["node", "salt"]).select(
            F.col("next").alias("node"),
            (F.col("score") * F.col("share") * damping).alias("score"),
        )
        scores = _sum_scores(initial, contributions)
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            scores = checkpoint(scores)

    walk_sums = {
        walk: F.sum(F.when(F.col("node.walk") == walk, F.col("score")))
        for walk in WALKS
    }
    hosts = (
        scores.groupBy(F.col("node.host").alias("host"))
        .agg(*[walk_sums[w].alias(w) for w in WALKS])
        .fillna(0.0)
    )
    # Normalising restores the mass lost at dangling nodes, which is equivalent to restarting at the seeds.
    means = hosts.agg(*map(F.avg, WALKS)).first()
    return checkpoint(
        hosts.withColumns(
            {walk: F.col(walk) / (mean or 1.0) for walk, mean in zip(WALKS, means)}
        )
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build the transition table: the ``share`` of its score that each ``node`` sends to ``next``.

    Each transition gets a ``salt`` between 1 and the node's number of ``salts``.
    """
    edges = edges.where(
        is_non_blank("source", "target")
        & (F.col("source") != F.col("target"))
        & (F.col("weight") > 0)
    )
    edges = checkpoint(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    forward = {"node": _node("trust", "source"), "next": _node("trust", "target")}
    backward = {
        "node": _node("distrust", "target"),
        "next": _node("distrust", "source"),
    }
    totals = {"total": F.sum("weight"), "salts": F.ceil(F.count("*") / EDGES_PER_SALT)}
    links = with_group_totals(
        stack(edges, [forward, backward], keep=["weight"]),
        ["node"],
        totals,
        spread_by=["next"],
    )
    probability = F.col("weight") / F.col("total")
    salt = F.pmod(F.xxhash64("next"), "salts") + 1
    return checkpoint(
        links.select(
            "node", "next", "salts", probability.alias("share"), salt.alias("salt")
        )
    )


def _sum_scores(scores: DataFrame, other: DataFrame) -> DataFrame:
    combined = scores.unionByName(other, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        F.sum("score").alias("score"), F.max("salts").alias("salts")
    )


def _node(walk: str, host_col: str) -> Column:
    return F.struct(F.lit(walk).alias("walk"), F.col(host_col).alias("host"))
