"""Incremental token counting, where re-encoding cost scales with the edit size rather than the document size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import split_batches
from wardlake.llm.frames import DOCUMENT_COLUMNS, restore_columns, alias_extra_columns
from wardlake.llm.token_tree import LEAF_CHARS, TokenCounter, TokenTree, read_ranks

_COUNTED_COLUMNS = (*DOCUMENT_COLUMNS, "token_tree")
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


def _trees_to_arrow(trees: list[tuple[list[int], list[int]]]) -> pa.Array:
    return pa.array(
        trees,
        pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}),
    )


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, *, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add the byte-level BPE token count ``n_tokens`` and the ``token_tree`` that ``apply_edits`` maintains.

    Requires no shuffle. Null and empty texts have zero tokens, and long texts are not truncated. The
    count depends only on the text, not on the id or other columns.
    """
    ranks = read_ranks(ranks_path)

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(ranks)
        for texts in batches:
            trees = (
                TokenTree.build(text.as_py() or "", counter, leaf_chars)
                for text in texts
            )
            yield _trees_to_arrow([(tree.chars, tree.tokens) for tree in trees])

    with_trees = alias_extra_columns(docs).withColumn(
        "tree", F.arrow_udf(build_trees, _TREE_SCHEMA)(F.make_valid_utf8("text"))
    )
    return restore_columns(
        with_trees,
        docs,
        n_tokens=F.col("tree.tokens")[1].cast("long"),
        token_tree=F.col("tree"),
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    ranks_path: str | None = None,
    *,
    leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply edits to the output of ``count_tokens``, updating ``text``, ``n_tokens`` and ``token_tree``.

    Each edit has a ``doc_id`` and a ``sequence`` number, and replaces ``length`` characters at the 0-based
    offset ``start`` with ``replacement``. Offsets refer to the text after all earlier edits. ``n_reencoded``
    is the number of characters that were re-encoded. The result can be stored and edited further.

    Ranges are clamped to the text. A null text or replacement is treated as empty, and a null length as 0.
    Edits with a null id, sequence or start are ignored, and identical edits are deduplicated. Ties in
    sequence are broken by start, length and replacement. Edits apply to every row with a matching id.
    """
    ranks = read_ranks(ranks_path)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks)
        for batch in split_batches(batches, "text"):
            texts, trees, reencoded = [], [], []
            for text, tree_fields, doc_edits in zip(
                *[batch[name].to_pylist() for name in ("text", "token_tree", "steps")]
            ):
                tree = TokenTree(text or "", **tree_fields)
                changes = [
                    (edit["start"], edit["length"], edit["replacement"])
                    for edit in doc_edits or ()
                ]
                reencoded.append(
                    sum(tree.edit(*change, counter, leaf_chars) for change in changes)
                )
                texts.append(tree.text if doc_edits else text)
                trees.append((tree.chars, tree.tokens))
            columns = dict(
                zip(batch.column_names, batch.columns),
                text=pa.array(texts, pa.string()),
            )
            columns.update(
                token_tree=_trees_to_arrow(trees),
                reencoded=pa.array(reencoded, pa.int64()),
            )
            yield pa.record_batch(columns).drop_columns("steps")

    edit_struct = F.struct(
        "sequence",
        "start",
        F.coalesce("length", F.lit(0)).alias("length"),
        F.coalesce(F.make_valid_utf8("replacement"), F.lit("")).alias("replacement"),
    )
    valid_edits = edits.dropna(subset=["doc_id", "sequence", "start"])
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit_struct)).alias("steps")
    )
    joined = (
        alias_extra_columns(counted_docs, _COUNTED_COLUMNS)
        .withColumn("text", F.make_valid_utf8("text"))
        .join(edits_by_doc, "doc_id", "left")
    )
    edited = joined.mapInArrow(
        edit_batches, joined.drop("steps").schema.add("reencoded", "long")
    )
    n_tokens = F.col("token_tree.tokens")[1].cast("long")
    return restore_columns(
        edited,
        counted_docs,
        _COUNTED_COLUMNS,
        n_tokens=n_tokens,
        n_reencoded=F.col("reencoded"),
    )
