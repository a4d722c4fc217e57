"""Exact Jaccard self-join on word shingles, returning connected components and link counts instead of pairs.

1. Prune documents that have too many unshared shingles to match any other document.
2. Deduplicate the remaining texts, giving each distinct text one ``member`` id.
3. Partition members into tiles of bounded size, co-locating likely matches, and search each tile's
   inverted index with DivideSkip.
4. If a member shares a rare shingle with a different component in another tile, probe that tile too.

Steps 1 and 4 rely on prefix filtering: under any global ordering of shingles, the prefixes of two
similar sets overlap. No step is approximate, so no link is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardlake.functions import ratio_rounded_up
from wardlake.llm.arrays import (
    GOLDEN,
    Texts,
    to_list_array,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches,
    sum_segments,
)
from wardlake.llm.divide_skip import SetIndex, min_candidate_size
from wardlake.llm.frames import (
    KEY,
    group_for_block_join,
    compute_num_partitions,
    restore_columns,
    row_key,
    alias_extra_columns,
    materialize_to_scratch,
    text_function,
)
from wardlake.operators import lookup
from wardlake.operators.components import with_component
from wardlake.sources import release

SHINGLES_PER_TILE = 1 << 16

# Fixed per-member contribution to a tile's load, on top of the member's shingle count.
_MEMBER_OVERHEAD = 16
# When a family spans several tiles, roughly this many of its members are replicated to all of them.
_NUM_PIVOTS = 16


class Shingling(NamedTuple):
    """Shingle length in words and the Jaccard similarity threshold for a match."""

    words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "Shingling":
        if shingle_words < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must lie from 0.001 to 1"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(1_000_000))

    def sets(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, with per-text offsets."""
        texts = Texts.of(column).lowered()
        words = texts.words()
        hashes = texts.hashes(words.starts, words.ends)
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.words + 1, n_words > 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        available_words = np.repeat(n_words, counts)
        rolling_hashes = np.zeros(len(shingle_starts), np.uint64)
        for step in range(self.words):
            rolling_hashes = rolling_hashes * GOLDEN + hashes.take(
                shingle_starts + step, mode="clip"
            ) * (step < available_words)
        shingles = mix64(rolling_hashes).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = mark_run_starts(shingles, offsets_to_parent_indices(offsets))
        return shingles[distinct_mask], lengths_to_offsets(
            sum_segments(distinct_mask, offsets)
        )

    def set_of_text(self) -> Column:
        return text_function(
            lambda texts: to_list_array(*self.sets(texts)), "array<long>"
        )("text")

    def size_of_text(self) -> Column:
        return text_function(
            lambda texts: pa.array(np.diff(self.sets(texts)[1])), "long"
        )("text")


def _find_singleton_keys(docs: DataFrame, shingling: Shingling) -> DataFrame:
    """Return the keys of documents that cannot match any other, aggregating only their prefix shingles.

    The threshold bounds how many of a set's shingles can be missing from a match. Each document emits
    a prefix in hash order of about 1.5 times that bound, and is pruned if more than ``allowance`` of
    those shingles appear in no other prefix.
    """

    def max_unmatched_shingles(sizes: np.ndarray) -> np.ndarray:
        return sizes - min_candidate_size(sizes, shingling.threshold)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, offsets = shingling.sets(batch["text"])
            sizes = np.diff(offsets)
            min_sizes = min_candidate_size(sizes, shingling.threshold)
            prefix_lengths = np.minimum(
                max_unmatched_shingles(sizes) + max_unmatched_shingles(sizes) // 2 + 1,
                sizes,
            )
            allowance = prefix_lengths - np.minimum(
                max_unmatched_shingles(min_sizes) // 2 + 1, min_sizes
            )
            prefixes = to_list_array(
                shingles[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            )
            yield pa.record_batch(
                {"key": batch["key"], "allowance": allowance, "shingles": prefixes}
            )

    doc_prefixes = docs.mapInArrow(
        extract_prefixes, f"{KEY}, allowance long, shingles array<long>"
    )
    doc_columns = ("id", "text_hash", "allowance")
    postings = doc_prefixes.select(
        "key.*", "allowance", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("owners"), *[F.min(c).alias(c) for c in doc_columns]
    )
    unshared_counts = shingle_stats.filter("owners = 1").groupBy(*doc_columns).count()
    return unshared_counts.filter("count > allowance").select(
        F.struct("id", "text_hash").alias("key")
    )


def _with_prefixes(members: DataFrame, shingling: Shingling) -> DataFrame:
    """Keep members that may have a match, adding the shared part of their ``prefix`` and their ``family``.

    Shingles are ordered by ascending frequency, which keeps boilerplate out of the prefixes. ``family`` is
    only a co-location heuristic: the most frequent ``leader`` (lowest member id) of a member's shared shingles.
    """

    def compute_prefixes_and_families(postings: pa.Table) -> pa.Table:
        columns = postings.select(["member", "length", "shingle", "owners"]).columns
        member_ids, lengths, shingles, doc_frequencies = (
            column.to_numpy() for column in columns
        )
        order = np.lexsort((shingles, doc_frequencies, member_ids))
        starts = np.flatnonzero(mark_run_starts(member_ids[order]))
        prefix_lengths = lengths[order[starts]]
        leader_counts = postings.group_by(
            ["member", "leader"], use_threads=False
        ).aggregate([([], "count_all")])
        leader_counts = leader_counts.sort_by(
            [
                ("member", "ascending"),
                ("count_all", "descending"),
                ("leader", "ascending"),
            ]
        )
        families = leader_counts.filter(
            mark_run_starts(leader_counts["member"].to_numpy())
        )
        prefixes = to_list_array(
            shingles[order[concat_ranges(starts, prefix_lengths)]],
            lengths_to_offsets(prefix_lengths),
        )
        return pa.table(
            {
                "member": families["member"],
                "family": families["leader"],
                "prefix": prefixes,
            }
        )

    shingle_col = F.explode(shingling.set_of_text()).alias("shingle")
    shingle_stats = members.select("member", shingle_col).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("owners"), F.min("member").alias("leader")
    )
    shingle_stats = materialize_to_scratch(
        shingle_stats.withColumn(
            "shingle", F.when(F.col("owners") > 1, F.col("shingle"))
        )
    )
    unshared_counts = (
        shingle_stats.filter("owners = 1")
        .groupBy(F.col("leader").alias("member"))
        .count()
    )
    numerator, denominator = shingling.threshold.as_integer_ratio()
    prefix_length = (
        F.col("size")
        - ratio_rounded_up(F.col("size") * numerator, denominator)
        + 1
        - F.zeroifnull("count")
    )
    candidates = materialize_to_scratch(
        members.join(unshared_counts, "member", "left")
        .withColumn("length", prefix_length)
        .filter("length > 0")
    )

    shared_postings = lookup(
        candidates.select("member", "length", shingle_col),
        shingle_stats.filter("owners > 1"),
        "shingle",
    )
    partitioned = shared_postings.withColumn(
        "part",
        F.pmod(
            F.hash("member"),
            F.lit(compute_num_partitions(candidates, "size", SHINGLES_PER_TILE)),
        ),
    )
    member_prefixes = partitioned.groupBy("part").applyInArrow(
        compute_prefixes_and_families, "member long, family long, prefix array<long>"
    )
    prefixed = materialize_to_scratch(
        candidates.select(members.columns).join(member_prefixes, "member")
    )
    release(shingle_stats, candidates)
    return prefixed


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each member a ``home`` tile, and replicate pivots (``pilot``) to their family's other tiles."""
    load = F.sum(F.col("size") + _MEMBER_OVERHEAD)
    family_stats = materialize_to_scratch(
        members.groupBy("family").agg(
            load.alias("load"), F.count("*").alias("relatives")
        )
    )
    n_parts = F.ceil(F.col("load") / tile_shingles)
    member_hash = F.xxhash64("member")
    home_part = F.pmod(member_hash, n_parts)
    with_pivots = lookup(members, family_stats, "family").withColumn(
        "pilot", F.pmod(F.hash(member_hash), "relatives") < _NUM_PIVOTS
    )
    target_parts = F.when(F.col("pilot"), F.sequence(F.lit(0), n_parts - 1)).otherwise(
        F.array(home_part)
    )
    tile = F.pmod(
        F.hash("family") + F.col("part"),
        F.lit(compute_num_partitions(family_stats, "load", tile_shingles)),
    )
    replicated = with_pivots.withColumn("part", F.explode(target_parts))
    return replicated.withColumns(
        {"tile": tile, "home": F.col("part") == home_part}
    ).drop("load", "relatives", "part")


def _search_within_tiles(tiled: DataFrame, shingling: Shingling) -> DataFrame:
    """Add each row's tile-local component ``label``, preferring a pivot's id so that labels agree across tiles."""

    def label_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("member", "ascending")])
        shingles, offsets = shingling.sets(tile["text"])
        index = SetIndex(shingles, offsets, np.arange(len(tile)), shingling.threshold)
        for row in range(len(tile)):
            index.link(shingles[offsets[row] : offsets[row + 1]], row, below=row)
        doc_ids = tile["doc_id"].to_numpy()
        priority_order = np.lexsort((doc_ids, ~tile["pilot"].to_numpy()))
        components, first_indices = np.unique(
            index.labels[priority_order], return_index=True
        )
        return tile.append_column(
            "label",
            pa.array(
                doc_ids[priority_order[first_indices]][
                    np.searchsorted(components, index.labels)
                ]
            ),
        )

    return tiled.groupBy("tile").applyInArrow(
        label_components, tiled.schema.toNullable().add("label", "long")
    )


def _postings(members: DataFrame, *columns: str) -> DataFrame:
    return members.select("member", *columns, F.explode("prefix").alias("shingle"))


def _route_postings_to_tiles(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each posting to every tile (``holder``) that has its shingle in some member's prefix."""
    return postings.join(
        _postings(members, "tile").selectExpr("shingle", "tile AS holder").distinct(),
        "shingle",
    )


def _group_candidates_by_tile(
    members: DataFrame,
    routed_postings: DataFrame,
    payload_column: str,
    tile_shingles: int,
) -> GroupedData:
    build_side = members.select("tile", "member", "text", "size", payload_column)
    probe_keys = materialize_to_scratch(
        routed_postings.selectExpr("member", "holder AS tile").distinct()
    )
    return group_for_block_join(
        build_side,
        probe_keys.join(build_side.drop("tile"), "member"),
        ["tile"],
        tile_shingles,
    )


def _search_across_tiles(
    members: DataFrame, shingling: Shingling, tile_shingles: int
) -> DataFrame:
    """Return pairs of component labels connected by cross-tile links.

    Matching members share a prefix shingle. If their labels differ, at least one is not that shingle's most
    frequent label, so only members with a minority label need to probe the tiles containing the shingle.
    """

    def find_label_pairs(block: pa.Table) -> pa.Table:
        build_side = block.filter(pc.invert(block["visiting"])).sort_by("size")
        probe_side = block.filter(block["visiting"]).sort_by("label")
        pairs = []
        if len(build_side):
            index = SetIndex(
                *shingling.sets(build_side["text"]),
                build_side["label"].to_numpy(),
                shingling.threshold,
            )
            shingles, offsets = shingling.sets(probe_side["text"])
            for row, label in enumerate(probe_side["label"].to_pylist()):
                pairs += [
                    (label, other)
                    for other in index.link(
                        shingles[offsets[row] : offsets[row + 1]], label
                    )
                ]
        return pa.table(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), ["label", "other"]
        )

    postings = _postings(members, "label", "tile")
    label_counts = postings.groupBy("shingle", "label").count()
    top_labels = label_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest")
    )
    minority_postings = lookup(postings, top_labels, "shingle").filter(
        "label <> commonest"
    )
    routed_postings = _route_postings_to_tiles(members, minority_postings).filter(
        "holder <> tile"
    )
    return _group_candidates_by_tile(
        members, routed_postings, "label", tile_shingles
    ).applyInArrow(find_label_pairs, "label long, other long")


def _hash_text() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _find_candidates_and_distinct_texts(
    docs: DataFrame, shingling: Shingling
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that may have a match, and their distinct texts with row counts in ``copies``."""
    valid_docs = docs.filter(
        F.isnotnull("doc_id") & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    texts = valid_docs.select(row_key().alias("key"), "text")
    singleton_keys = materialize_to_scratch(_find_singleton_keys(texts, shingling))
    candidate_texts = texts.join(singleton_keys, "key", "left_anti")
    candidates = materialize_to_scratch(
        candidate_texts.select(F.col("key.id").alias("doc_id"), _hash_text(), "text")
    )
    release(singleton_keys)
    distinct_texts = candidates.groupBy("digest", "text").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    member_columns = {
        "member": F.monotonically_increasing_id(),
        "size": shingling.size_of_text(),
    }
    return candidates, materialize_to_scratch(
        distinct_texts.withColumns(member_columns)
    )


def _find_spanning_edges(
    docs: DataFrame, shingling: Shingling, tile_shingles: int
) -> DataFrame:
    """Return id pairs, about one per duplicate, with the same connected components as the full link graph."""
    candidates, members = _find_candidates_and_distinct_texts(docs, shingling)
    prefixed = _with_prefixes(members.drop("digest", "copies"), shingling)
    labelled = materialize_to_scratch(
        _search_within_tiles(_assign_tiles(prefixed, tile_shingles), shingling)
    )
    cross_tile_edges = _search_across_tiles(
        labelled.filter("home"), shingling, tile_shingles
    )

    exact_duplicate_edges = lookup(
        candidates.drop("text"),
        members.selectExpr("digest", "doc_id AS label"),
        "digest",
    ).drop("digest")
    edges = materialize_to_scratch(
        exact_duplicate_edges.union(labelled.select("doc_id", "label"))
        .union(cross_tile_edges)
        .filter("doc_id <> label")
    )
    release(candidates, members, prefixed, labelled)
    return edges


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the document's connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. ``tile_shingles`` affects memory use but not the result.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated.
    Rows that share an id are a single vertex in the link graph. A row with a null id has no links
    and a null component.
    """
    shingling = Shingling.of(shingle_words, threshold)
    with_sizes = alias_extra_columns(docs).withColumn("size", shingling.size_of_text())
    components = with_component(
        with_sizes,
        "doc_id",
        _find_spanning_edges(docs, shingling, tile_shingles),
        "component",
    )
    return restore_columns(
        components, docs, n_shingles=F.col("size"), component_id=F.col("component")
    )


def count_jaccard_links(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Add ``n_links``, the number of other rows linked to each row, as defined in ``jaccard_components``.

    Pairs are not emitted, but every link between distinct texts must be found. Unlike computing components,
    this is therefore quadratic in the size of a near-duplicate cluster. Duplicate rows link to each other.
    """
    shingling = Shingling.of(shingle_words, threshold)

    def count_block_links(block: pa.Table) -> pa.Table:
        build_side = block.filter(pc.invert(block["visiting"])).sort_by("size")
        probe_side = block.filter(block["visiting"])
        link_counts = np.zeros(len(probe_side), np.int64)
        copy_counts = build_side["copies"].to_numpy()
        if len(build_side):
            index = SetIndex(
                *shingling.sets(build_side["text"]),
                np.arange(len(build_side)),
                shingling.threshold,
            )
            shingles, offsets = shingling.sets(probe_side["text"])
            link_counts[:] = [
                copy_counts[index.similar(shingles[start:end])].sum()
                for start, end in zip(offsets, offsets[1:])
            ]
        return pa.table({"member": probe_side["member"], "links": link_counts})

    candidates, members = _find_candidates_and_distinct_texts(docs, shingling)
    prefixed = _with_prefixes(members.drop("digest"), shingling)
    tiled = materialize_to_scratch(
        _assign_tiles(prefixed, tile_shingles).filter("home")
    )
    blocks = _group_candidates_by_tile(
        tiled,
        _route_postings_to_tiles(tiled, _postings(tiled)),
        "copies",
        tile_shingles,
    )
    links_per_member = (
        blocks.applyInArrow(count_block_links, "member long, links long")
        .groupBy("member")
        .agg(F.sum("links").alias("links"))
    )
    # Counts include the member's own copies; a member with no count matches only those. Subtract the self-match.
    links_per_text = materialize_to_scratch(
        members.join(links_per_member, "member", "left").selectExpr(
            "digest", "nvl(links, copies) - 1 AS links"
        )
    )
    release(candidates, members, prefixed, tiled)
    with_counts = lookup(
        alias_extra_columns(docs).withColumn("digest", _hash_text()),
        links_per_text,
        "digest",
        "left",
    )
    return restore_columns(
        with_counts,
        docs,
        n_links=F.zeroifnull(F.when(F.isnotnull("doc_id"), F.col("links"))),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each component from ``jaccard_components``, dropping duplicate rows."""
    components = jaccard_components(
        alias_extra_columns(docs), shingle_words=shingle_words, threshold=threshold
    )
    representatives = components.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    return restore_columns(representatives.dropDuplicates(["doc_id", "text"]), docs)
