"""Skew-aware many-to-few joins."""

from collections.abc import Iterable, Sequence
from itertools import zip_longest
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources.constants import constant_table

# Fraction of rows sampled to detect hot keys. This affects partition balance, never the join result.
HOT_KEY_SAMPLE = 0.01
# A key sampled fewer times than this may be noise, and has too few rows to overload a task.
HOT_KEY_MIN_SAMPLES = 3

# Hot key salt counts for each sampled DataFrame, indexed by key hash expression.
_skew_profile_cache: WeakKeyDictionary[DataFrame, dict[str, list[dict]]] = (
    WeakKeyDictionary()
)


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for the table. For a materialized table, this is the size of its files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(table: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return _sql_conf(table).autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(table) <= broadcast_threshold(table)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in ``df``, so both join sides agree even if one uses a narrower type."""
    return F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]
    )


def _profile_key_skew(
    df: DataFrame, key_hashes: Iterable[Column]
) -> dict[str, list[dict]]:
    """Return the number of salt buckets for each key that would overload a shuffle partition.

    A hot key has more than half an average partition's rows, so there are fewer than two per shuffle
    partition regardless of input size. All hashes not yet cached for ``df`` are profiled in a single scan.
    """
    profile = _skew_profile_cache.setdefault(df, {})
    if uncached := {
        str(key_hash): key_hash
        for key_hash in key_hashes
        if str(key_hash) not in profile
    }:
        sampled = df.select(F.array(*uncached.values()).alias("keys")).sample(
            HOT_KEY_SAMPLE, seed=0
        )
        counts = (
            sampled.select(F.posexplode("keys").alias("kind", "_hot_key"))
            .groupBy("kind", "_hot_key")
            .count()
        )
        fraction = F.col("count") * len(uncached) / counts.agg(F.sum("count")).scalar()
        salt_counts = counts.withColumn(
            "_salts",
            F.ceil(2 * _sql_conf(df).numShufflePartitions() * fraction).cast("int"),
        )
        hot_keys = salt_counts.filter(
            (F.col("count") >= HOT_KEY_MIN_SAMPLES) & (F.col("_salts") > 1)
        ).collect()
        profile |= {
            name: [row.asDict() for row in hot_keys if row.kind == index]
            for index, name in enumerate(uncached)
        }
    return profile


def _get_hot_key_salts(df: DataFrame, key_hash: Column) -> list[dict]:
    return _profile_key_skew(df, [key_hash])[str(key_hash)]


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether sampling finds a key with too many rows for one task."""
    return bool(_get_hot_key_salts(df, _key_hash(df, [key])))


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if sampling finds no hot keys."""
    key_hash = _key_hash(df, keys)
    hot_hashes = [entry["_hot_key"] for entry in _get_hot_key_salts(df, key_hash)]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def prepare_lookups(
    df: DataFrame, tables: Iterable[DataFrame], table_bytes: Iterable[int] = ()
) -> None:
    """Detect hot keys in ``df`` for several lookups in one scan. Each table must contain only its join keys.

    ``table_bytes`` lists the sizes that will be passed to those lookups, in the same order as ``tables``.
    """
    shuffled_tables = [
        table
        for table, size in zip_longest(tables, table_bytes)
        if (size is not None and size > broadcast_threshold(table))
        or not any(map(fits_broadcast, (table, df)))
    ]
    _profile_key_skew(df, [_key_hash(df, table.columns) for table in shuffled_tables])


def expect_no_hot_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Let later lookups skip sampling ``df`` for keys known to be unique. This never affects results."""
    _skew_profile_cache.setdefault(df, {})[str(_key_hash(df, keys))] = []


def narrowed(table: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``table`` to the keys of ``df`` if they can be broadcast; otherwise return it unchanged.

    Applied before a join with ``df``, this preserves the result and avoids shuffling a large table for a small batch.
    """
    keys_df = df.select(*keys)
    return (
        table.join(keys_df, list(keys), "left_semi")
        if fits_broadcast(keys_df)
        else table
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    spread_by: str | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    If either side is within the broadcast threshold, skew is harmless and Spark plans the join.
    Otherwise each hot key, including null, is salted across several partitions, and only the table's
    rows for those keys are replicated to each. ``how`` is inner, left, left_semi or left_anti.

    Hot keys are detected by sampling ``df``, or ``keys_like`` if given as a cheaper source of the same
    keys. The salt comes from the input partition id, which separates even identical rows. Salting by
    the column ``spread_by`` instead lets Catalyst push a later filter down through the join.

    Spark estimates a table's size from its files, which can be far smaller than its in-memory size. If
    the in-memory size is passed as ``table_bytes`` and exceeds the threshold, the table is never broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"lookup cannot do a {how} join")
    if table_bytes is not None and table_bytes > broadcast_threshold(table):
        table = table.hint("merge")
    elif fits_broadcast(table):
        return df.join(table, keys, how)
    elif fits_broadcast(df):
        return df.join(
            table if how == "inner" else narrowed(table, df, keys), keys, how
        )

    key_hash = _key_hash(df, keys)
    hot_key_salts = _get_hot_key_salts(df if keys_like is None else keys_like, key_hash)
    if not hot_key_salts:
        return df.join(table, keys, how)
    hot_keys = F.broadcast(
        constant_table(df.sparkSession, hot_key_salts, "_hot_key bigint, _salts int")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salted = add_salt(
        df,
        F.pmod(F.hash(spread_by) if spread_by else F.spark_partition_id(), num_salts),
    )
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join ``parents`` to ``children``, allowing any number of children per parent.

    The nullable side of an outer join cannot be split to handle skew. If there is a hot key, parents
    with and without children are therefore computed separately and unioned.
    """
    if fits_broadcast(children) or not has_hot_key(children, key):
        return parents.join(children, key, "left")
    unmatched_parents = lookup(
        parents, children.select(key).distinct(), key, "left_anti"
    )
    return unmatched_parents.unionByName(
        lookup(children, parents, key), allowMissingColumns=True
    )


def flag_matches(
    df: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``keys_df``, a table of distinct keys."""
    joined = lookup(
        df,
        keys_df.withColumn(flag_col, F.lit(True)),
        keys_df.columns,
        "left",
        keys_like=keys_like,
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
