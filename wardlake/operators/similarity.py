"""Finding texts within two edits of each other, without comparing all pairs in a block.

Two texts that are at most two edits apart become equal once at most two characters are deleted from
each. Texts are therefore joined on hashes of what their deletions leave, and only those that meet are
compared. Texts that share such a remainder are all nearly equal, so the candidates stay close to the
result in number even if one block holds a large share of all texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup
from wardlake.sources import materialize

MAX_EDITS = 2

# Up to this many texts in a block, each has fewer rivals than remainders and is compared with them directly.
SMALL_BLOCK_SIZE = 16

# The text without its characters at ``first`` and ``second``. A position past the end deletes nothing.
_DELETION_VARIANT_SQL = "concat(left(text, first - 1), substr(text, first + 1, second - first - 1), substr(text, second + 1))"


def find_similar_texts(texts: DataFrame, block: Sequence[str]) -> DataFrame:
    """From distinct rows of ``block`` and ``text``: each ``text``, a greater ``other`` and their ``distance``."""
    sizes = (
        texts.groupBy(*block)
        .agg(F.count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    rivals = materialize(lookup(texts, sizes, block))
    is_crowded = F.col("block_size") > SMALL_BLOCK_SIZE
    remainders = (
        rivals.filter(is_crowded)
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS first")
        .selectExpr(
            "*",
            "explode(sequence(first + 1, greatest(first, length(text)) + 1)) AS second",
        )
        .select(
            *block, "text", F.xxhash64(F.expr(_DELETION_VARIANT_SQL)).alias("remainder")
        )
        .distinct()
        .union(rivals.filter(~is_crowded).select(*block, "text", F.lit(0)))
    )
    # The size of the remainders cannot be estimated from their source, so they must not be broadcast.
    others = remainders.withColumnRenamed("text", "other").hint("merge")
    return (
        remainders.join(others, [*block, "remainder"])
        .filter("text < other")
        .select(*block, "text", "other")
        .distinct()
        .withColumn("distance", F.levenshtein("text", "other", MAX_EDITS))
        .filter("distance >= 0")
    )
