"""Resolve pointer chains to their terminal ids using pointer doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup
from wardlake.sources import materialize, materialize_measured


def resolve_chains(
    edges: DataFrame, keys: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Replace each edge's ``dst`` with the terminal id of its chain, and add ``n_steps`` and ``loops``.

    ``edges`` must have at most one row per ``keys`` and ``src``. Each iteration extends every unresolved
    path by the path starting at its destination, so a chain of n edges takes about log2(n) iterations. Each
    iteration resolves at least one path while acyclic ones remain; any paths left after that lead into
    a cycle and get a null ``dst`` and ``n_steps``.
    """
    paths = materialize(
        edges.selectExpr(*keys, src, dst, "1L AS n_steps", "true AS loops")
    )
    n_resolved = 0
    while True:
        next_paths = paths.select(*keys, src, dst, "n_steps", "loops").toDF(
            *keys, dst, "_end", "_steps", "_loops"
        )
        extended = lookup(
            paths.filter("loops"), next_paths, [*keys, dst], "left"
        ).select(
            *keys,
            src,
            F.coalesce("_end", dst).alias(dst),
            (F.col("n_steps") + F.zeroifnull("_steps")).alias("n_steps"),
            F.coalesce("_loops", F.lit(False)).alias("loops"),
        )
        paths, stats = materialize_measured(
            extended.unionByName(paths.filter("NOT loops")),
            finished=F.count_if(~F.col("loops")),
            walks=F.count("*"),
        )
        if stats.finished in (n_resolved, stats.walks):
            return paths.withColumns(
                {
                    name: F.when(~F.col("loops"), F.col(name))
                    for name in (dst, "n_steps")
                }
            )
        n_resolved = stats.finished
