"""Bitmap-encoded sets of integer ids, for membership checks on large tables without a shuffle.

Sequential ids take little more than one bit each, so tens of millions can be broadcast. A set that is
too large or too sparse to broadcast falls back to a regular shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import (
    broadcast_threshold,
    fits_broadcast,
    lookup,
    prepare_lookups,
)
from wardlake.sources import materialize, materialize_measured

# Each block covers 512 consecutive ids, one bit per id, stored as eight 64-bit words.
_WORD_SHIFT, _BLOCK_SHIFT = 6, 9
_WORD_COLUMNS = tuple(
    f"_word_{index}" for index in range(1 << (_BLOCK_SHIFT - _WORD_SHIFT))
)
# This many bits per key gives a false positive rate of about 3%.
_BITS_PER_KEY = 32


class IdSet:
    """A bitmap of the distinct non-null values in an integer ``column``.

    ``size`` is the number of ids in the set. ``is_key`` is true if the column is unique and non-null.
    """

    def __init__(self, df: DataFrame, column: str, *block_aggs: Column):
        self._block = f"_block_{column}"
        self._id = F.col(column).cast("long")
        self._word = F.shiftright(self._id, _WORD_SHIFT).bitwiseAND(
            len(_WORD_COLUMNS) - 1
        )
        self._bit = self._id.bitwiseAND((1 << _WORD_SHIFT) - 1).cast("int")
        words = [
            F.bit_or(F.when(self._word == index, self._shifted(1)).otherwise(0)).alias(
                word
            )
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        blocks = (
            self.with_block(df)
            .groupBy(self._block)
            .agg(F.count("*").alias("_rows"), *words, *block_aggs)
        )
        id_count = F.sum(sum(map(F.bit_count, _WORD_COLUMNS)))
        materialized, metrics = materialize_measured(
            blocks, blocks=F.count("*"), seen=F.sum("_rows"), ids=id_count
        )
        self._blocks = materialized.drop("_rows")
        self.size = metrics.ids or 0
        self.is_key = metrics.seen == metrics.ids
        self.bytes = 8 * len(self._blocks.columns) * metrics.blocks

    def _shifted(self, bits: int) -> Column:
        return F.call_function("shiftleft", F.lit(bits).cast("long"), self._bit)

    def _holds(self) -> Column:
        word = F.coalesce(
            *[
                F.when(self._word == index, F.col(word))
                for index, word in enumerate(_WORD_COLUMNS)
            ]
        )
        return F.getbit(word, self._bit).eqNullSafe(1)

    def _joined(self, df: DataFrame, keys_like: DataFrame | None) -> DataFrame:
        key_source = None if keys_like is None else self.with_block(keys_like)
        return lookup(
            self.with_block(df),
            self._blocks,
            self._block,
            "left",
            keys_like=key_source,
            table_bytes=self.bytes,
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add the block join key to ``df`` if it is missing."""
        if self._block in df.columns:
            return df
        return df.withColumn(self._block, F.shiftright(self._id, _BLOCK_SHIFT))

    def block_keys(self) -> DataFrame:
        """Return the block join keys present in the set."""
        return self._blocks.select(self._block)

    def flag(
        self, df: DataFrame, flag_col: str, *, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add a boolean ``flag_col`` marking rows whose id is in the set. See ``lookup`` for ``keys_like``."""
        return self._joined(df, keys_like).select(
            *df.columns, self._holds().alias(flag_col)
        )


class IdMapping(IdSet):
    """A mapping from each id in ``column`` to its ``new_id`` in ``pairs``.

    If adjacent ids map to consecutive new ids, as when compacting a sequence, every new id can be derived
    from its block's bitmap and first new id. This is verified for every pair; any other mapping falls back
    to a join with ``pairs``.
    """

    def __init__(self, pairs: DataFrame, column: str):
        super().__init__(pairs, column, F.min("new_id").alias("_first_id"))
        self.pairs, self._column = pairs, column
        # Unique ids cannot skew a block, so there is no need to sample them.
        derived_ids = self._counted(pairs, self._blocks if self.is_key else None)
        self._is_consecutive = derived_ids.filter(
            ~F.equal_null("_counted", "new_id")
        ).isEmpty()

    def _counted(self, df: DataFrame, keys_like: DataFrame | None) -> DataFrame:
        """Add ``_counted``: the block's first new id plus its count of lower ids, or null for an unknown id.

        The id's word is projected once as a column. Inlining it at every use generates more code than the
        JVM will compile.
        """
        word_index = F.col("_index")
        id_word = F.col("_own_word")
        joined = self._joined(df, keys_like).withColumn("_index", self._word)
        joined = joined.withColumn(
            "_own_word", F.get(F.array(*_WORD_COLUMNS), word_index)
        )
        rank_in_word = F.bit_count(id_word.bitwiseAND(F.bitwise_not(self._shifted(-1))))
        prior_counts = [
            F.when(word_index > i, F.bit_count(word)).otherwise(0)
            for i, word in enumerate(_WORD_COLUMNS[:-1])
        ]
        new_id = F.try_add("_first_id", sum(prior_counts, rank_in_word))
        return joined.withColumn(
            "_counted", F.when(F.getbit(id_word, self._bit) == 1, new_id)
        )

    def definition(self) -> DataFrame:
        """Return the most compact table that fully defines the mapping."""
        return self._blocks if self._is_consecutive else self.pairs

    def renumbers(self, df: DataFrame) -> bool:
        """Return whether the mapping is consecutive, covers exactly the rows of ``df``, and gives each a unique id."""
        if not (self.is_key and self._is_consecutive):
            return False
        new_ids = IdSet(self.translate(df, keys_like=self._blocks), self._column)
        return new_ids.is_key and new_ids.size == self.size

    def translate(
        self, df: DataFrame, *, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Replace each id with its new id, or with null if it is unmapped."""
        if self._is_consecutive:
            joined = self._counted(df, keys_like)
            new_id = F.col("_counted")
        else:
            joined = lookup(df, self.pairs, self._column, "left", keys_like=keys_like)
            new_id = F.col("new_id")
        return joined.withColumn(self._column, new_id).select(df.columns)


def keys_for(df: DataFrame, id_sets: Sequence[IdSet]) -> DataFrame:
    """Profile key skew in one scan and return the ``keys_like`` to reuse in all joins of ``df`` to ``id_sets``."""
    for id_set in id_sets:
        df = id_set.with_block(df)
    prepare_lookups(
        df,
        [id_set.block_keys() for id_set in id_sets],
        [id_set.bytes for id_set in id_sets],
    )
    return df


def sparse_lookup(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left ``lookup`` of ``df`` in ``table``, optimized for few matches. Key types must agree on both sides.

    If the table is too large to broadcast, a bitmap of its key hashes is broadcast as a Bloom filter, and
    only candidate matches are shuffled. The bitmap is capped at the broadcast threshold, at the cost of more
    false positives. Candidates are materialized, so sampling them or reading only the matches does not
    rescan ``df``.
    """
    # Each block stores its words plus its key.
    max_blocks = broadcast_threshold(table) // (8 * (len(_WORD_COLUMNS) + 1))
    if max_blocks < 1 or fits_broadcast(table) or fits_broadcast(df):
        return lookup(df, table, keys, "left")
    bit_index = F.pmod(
        F.xxhash64(*keys),
        F.lit(min(_BITS_PER_KEY * table.count() + 1, max_blocks << _BLOCK_SHIFT)),
    )
    flagged = IdSet(table.select(bit_index.alias("_bit")), "_bit").flag(
        df.withColumn("_bit", bit_index), "_hit"
    )
    candidates, unmatched = (
        flagged.filter(condition).select(df.columns)
        for condition in ("_hit", "NOT _hit")
    )
    return lookup(materialize(candidates), table, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
