"""Detection and removal of benchmark text in training documents, using only built-in Spark functions.

The benchmark's normalised word n-grams are broadcast as a set of hashes. Every window of every
document is checked against that set, and the few candidate matches are verified against the n-gram text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.frames import (
    evaluate_once,
    with_row_key,
    restore_columns,
    row_key,
    materialize_to_scratch,
)
from wardlake.llm.spans import sum_span_lengths, merge_spans
from wardlake.llm.words import SEPARATORS, tokenize_lowercase
from wardlake.operators import lookup

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20

# Per-row overhead across the two broadcast tables, excluding the text.
_ROW_BYTES = 96


def _hash_window(length: int) -> Column:
    """Hash up to ``length`` elements of ``words``, beginning at ``start``."""
    return F.xxhash64(
        *[F.get("words", F.col("start") + offset) for offset in range(length)]
    )


def _extract_phrase() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", tokenize_lowercase("text").alias("words")
    ).filter(F.size("words") > 0)
    with_length = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    )
    windows = with_length.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    fingerprint = _hash_window(window_words).alias("fingerprint")
    return windows.select(
        "item_id", "length", fingerprint, _extract_phrase().alias("phrase")
    ).distinct()


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Build a window of each length at every word position. Texts without words get a null ``start``."""
    # With a non-outer generator, Catalyst would infer a filter that tokenizes every text two more times.
    tokenized = docs.select(
        row_key().alias("key"), tokenize_lowercase("text").alias("words")
    )
    exploded = tokenized.select(
        "key", "words", F.posexplode_outer("words").alias("start", "word")
    )
    stack_args = [
        expr for length in lengths for expr in (F.lit(length), _hash_window(length))
    ]
    return exploded.select(
        "*", F.stack(F.lit(len(lengths)), *stack_args).alias("length", "fingerprint")
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Compute ``n_words``, the matched word ``spans`` and the ``item_ids`` for each ``key`` in a single pass."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    benchmark_windows = materialize_to_scratch(
        _build_benchmark_windows(benchmark, window_words)
    )
    lengths, estimated_bytes = benchmark_windows.agg(
        F.collect_set("length"), F.sum(F.octet_length("phrase") + _ROW_BYTES)
    ).first()
    doc_windows = _build_document_windows(docs, sorted(lengths) or [window_words])
    phrase_columns = (
        "key",
        "start",
        F.size("words").alias("n_words"),
        _extract_phrase().alias("phrase"),
    )
    phrases = benchmark_windows.select("phrase", "length", "item_id")
    # Keep each text's first window even if it has no match, to preserve the word count.
    is_first = F.zeroifnull("start") == 0
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        fingerprints = F.broadcast(
            benchmark_windows.select(
                "fingerprint", F.lit(True).alias("probable")
            ).distinct()
        )
        candidates = doc_windows.join(fingerprints, "fingerprint", "left").filter(
            F.col("probable") | is_first
        )
        verified = candidates.select(*phrase_columns).join(
            F.broadcast(phrases), "phrase", "left"
        )
    else:
        verified = lookup(
            doc_windows.select(*phrase_columns), phrases, "phrase", "left"
        ).filter(F.isnotnull("length") | is_first)
    aggregations = F.max("n_words").alias("n_words"), F.sort_array(
        F.collect_set("item_id")
    ).alias("item_ids")
    return merge_spans(
        verified.withColumn("end", F.col("start") + F.col("length")), *aggregations
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, the word ``spans`` that match a benchmark window, ``n_hit`` and the matched ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of
    an item, or the entire item if it is shorter. Matching ignores ASCII case and word separators. If the
    benchmark windows exceed ``max_broadcast_bytes``, a salted shuffle join replaces the broadcast join,
    with the same result.

    Null and empty texts have no words, on either side, and an empty benchmark matches nothing. Texts are
    not truncated. Duplicate rows get the same result, and duplicate items are listed once. A null
    ``doc_id`` is treated like any other. An item with a null id still matches but is omitted from
    ``item_ids``.
    """
    matches = materialize_to_scratch(
        _find_contaminated_spans(docs, benchmark, window_words, max_broadcast_bytes)
    )
    return restore_columns(
        with_row_key(docs).join(matches, "key"),
        docs,
        n_words=F.col("n_words").cast("long"),
        spans=F.col("spans"),
        n_hit=sum_span_lengths(F.col("spans")),
        item_ids=F.col("item_ids"),
    )


def _remove_contaminated_words() -> Column:
    """Remove the words in ``spans`` from the text, along with their trailing separators."""

    def join_clean_tokens(tokens: Column) -> Column:
        starts = F.array_prepend("spans.end", F.lit(0))
        ends = F.array_append("spans.start", F.size(tokens))
        clean_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(clean_slices), "")

    separators = "".join(rf"\x{ord(character):02X}" for character in SEPARATORS)
    tokens = F.regexp_extract_all("text", F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.concat(
        F.regexp_extract("text", f"^[{separators}]*", 0),
        evaluate_once(tokens, join_clean_tokens),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove matches detected by ``find_contamination``: entire ``"documents"`` or only the matched ``"spans"``.

    Clean documents, including null and empty ones, are returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}; choose 'documents' or 'spans'")
    matches = materialize_to_scratch(
        _find_contaminated_spans(
            docs, benchmark, window_words, max_broadcast_bytes
        ).filter(F.size("spans") > 0)
    )
    joined = with_row_key(docs).join(matches, "key", "left")
    is_clean = F.isnull("spans")
    if remove == "documents":
        return restore_columns(joined.filter(is_clean), docs)
    return restore_columns(
        joined,
        docs,
        text=F.when(is_clean, F.col("text")).otherwise(_remove_contaminated_words()),
    )
