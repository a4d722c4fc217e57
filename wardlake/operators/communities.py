"""Communities of high modularity in a weighted, undirected graph.

The two moves of the Louvain method, a node changing community and two communities merging, are each
made for the whole graph at once with joins. Starting from every node joined to its best neighbour,
rather than from single nodes, saves most of the passes. Merges run on the graph of the communities
themselves, and the tables of a pass are freed as soon as a later one supersedes them.
"""

from dataclasses import dataclass
from itertools import count
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.components import with_component
from wardlake.operators.joins import lookup
from wardlake.session import concurrently
from wardlake.sources import materialize, materialize_measured, release

# One in this many nodes sits out each pass, so that neighbours do not swap communities for ever.
_RESTING = 5


@dataclass(frozen=True)
class _Division:
    """``members`` has each node's degree and community; ``ties`` its weight towards each community it touches."""

    members: DataFrame
    ties: DataFrame
    modularity: float


def _best(options: DataFrame, chooser: str, choice: str, gain: Column) -> DataFrame:
    """For each chooser, the choice with the greatest ``gain``; the lowest among equals."""
    best = F.min(F.struct((-gain).alias("loss"), choice))
    return options.groupBy(chooser).agg(
        best[choice].alias(choice), (-best["loss"]).alias("gain")
    )


class _Graph:
    """A graph as ``arcs``, which hold every edge in both directions."""

    def __init__(self, edges: DataFrame):
        both_ways = edges.toDF("a", "b", "weight").selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
        )
        self.arcs = materialize(
            both_ways.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        )
        degrees = self.arcs.groupBy("node").agg(F.sum("weight").alias("degree"))
        self.degrees, size = materialize_measured(degrees, weight=F.sum("degree"))
        self.weight = float(size.weight or 1)

    def divide(self, members: DataFrame) -> _Division:
        """Measure an assignment of nodes to communities. A community's ``volume`` is its share of all degrees."""
        members = materialize(members.select("node", "degree", "community"))
        volumes = members.groupBy("community").agg(
            (F.sum("degree") / self.weight).alias("volume")
        )
        neighbours = members.selectExpr("node AS neighbour", "community AS other")
        ties = (
            lookup(self.arcs, neighbours, "neighbour")
            .groupBy("node", "other")
            .agg(F.sum("weight").alias("weight"))
        )
        ties = lookup(ties, members, "node", keys_like=self.arcs)
        ties = lookup(ties, volumes, "community", keys_like=members)
        ties = lookup(
            ties, volumes.toDF("other", "other_volume"), "other", keys_like=neighbours
        )
        inside = (F.col("community") == F.col("other")).cast("int")
        ties, total = materialize_measured(
            ties, excess=F.sum(F.col("weight") * (inside - F.col("volume")))
        )
        return _Division(members, ties, (total.excess or 0) / self.weight)

    def join_best_neighbours(self, above_chance: bool) -> _Division:
        """Join each node to the neighbour with the most weight, or with the most beyond what chance gives."""
        options, gain = self.arcs, F.col("weight")
        if above_chance:
            options = lookup(options, self.degrees, "node")
            options = lookup(
                options,
                self.degrees.toDF("neighbour", "other_degree"),
                "neighbour",
                keys_like=self.arcs,
            )
            gain -= F.col("degree") / self.weight * F.col("other_degree")
        links = _best(options, "node", "neighbour", gain).drop("gain")
        return self.divide(with_component(self.degrees, "node", links, "community"))

    def move_nodes(self, division: _Division, turn: int) -> _Division:
        """Let most nodes move to the community in which they add the most modularity."""
        degree = F.col("degree")
        own_share = F.when(
            F.col("community") == F.col("other"), degree / self.weight
        ).otherwise(0)
        awake = division.ties.filter(
            F.pmod(F.xxhash64("node", F.lit(turn)), _RESTING) > 0
        )
        moves = _best(
            awake,
            "node",
            "other",
            F.col("weight") - degree * (F.col("other_volume") - own_share),
        )
        moved = division.members.join(moves, "node", "left")
        return self.divide(moved.withColumn("community", F.nvl("other", "community")))

    def merge_communities(self, division: _Division, min_gain: float) -> _Division:
        """Merge communities for as long as a pass over their contracted graph gains more than ``min_gain``."""
        between = division.ties.filter("community <> other").groupBy(
            "community", "other"
        )
        arcs = materialize(between.agg(F.sum("weight").alias("weight")))
        degrees = division.members.groupBy("community").agg(
            F.sum("degree").alias("degree")
        )
        unmerged = parts = degrees.withColumn("part", F.col("community"))
        while (
            merges := _mutual_merges(arcs, parts, self.weight, min_gain)
        ) is not None:
            contracted = _renamed(
                _renamed(arcs, merges, "community"), merges, "other"
            ).filter("community <> other")
            spent = (arcs, parts)
            arcs = materialize(
                contracted.groupBy("community", "other").agg(
                    F.sum("weight").alias("weight")
                )
            )
            parts = materialize(_renamed(parts, merges, "community"))
            release(*spent)
        if parts is not unmerged:
            division = self.divide(
                _renamed(
                    division.members, parts.select("part", "community"), "community"
                )
            )
        release(arcs, parts)
        return division


def _renamed(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """The rows with ``column`` changed as the two columns of ``names``, old and new, say."""
    named = lookup(rows, names.toDF(column, "new_name"), column, "left")
    return named.withColumn(column, F.nvl("new_name", column)).drop("new_name")


def _mutual_merges(
    arcs: DataFrame, parts: DataFrame, weight: float, min_gain: float
) -> DataFrame | None:
    """The pairs of communities that are each other's most gainful partner. The best pair of all always is.

    The gains of separate pairs add up, so there is no result unless their sum exceeds ``min_gain``.
    """
    volumes = parts.groupBy("community").agg((F.sum("degree") / weight).alias("volume"))
    sized = lookup(
        lookup(arcs, volumes, "community"),
        volumes.toDF("other", "other_volume"),
        "other",
        keys_like=arcs,
    )
    gain = F.col("weight") / weight - F.col("volume") * F.col("other_volume")
    wishes = _best(sized.filter(gain > 0), "community", "other", gain)
    pair = [
        F.greatest("community", "other").alias("community"),
        F.least("community", "other").alias("other"),
    ]
    mutual = (
        wishes.groupBy(pair)
        .agg(F.count("*").alias("wishes"), F.sum("gain").alias("gain"))
        .filter("wishes = 2")
    )
    merges, total = materialize_measured(mutual, gain=F.sum("gain"))
    return merges.select("community", "other") if (total.gain or 0) > min_gain else None


def _better(kept: _Division, other: _Division) -> _Division:
    """The division with the higher modularity, the first if they tie. The other one's tables are freed."""
    best, worse = sorted((kept, other), key=attrgetter("modularity"), reverse=True)
    release(worse.members, worse.ties)
    return best


def communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Given two nodes and a weight per edge: each ``node``, its ``degree``, and the lowest id in its ``community``.

    Modularity never falls from one pass to the next. The search ends when neither moving nodes nor
    merging communities raises it by more than ``min_gain``.
    """
    graph = _Graph(edges)
    starts = concurrently(edges.sparkSession, graph.join_best_neighbours, [False, True])
    best = _better(*starts.values())
    for turn in count():
        before = best.modularity
        best = _better(best, graph.move_nodes(best, turn))
        if best.modularity <= before + min_gain:
            merged = graph.merge_communities(best, min_gain)
            if merged is best:
                break
            best = _better(merged, best)
    release(graph.arcs, best.ties)
    names = best.members.groupBy("community").agg(F.min("node").alias("lowest"))
    return lookup(best.members, names, "community").select(
        "node", "degree", F.col("lowest").alias("community")
    )
