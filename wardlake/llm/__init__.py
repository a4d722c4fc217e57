"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and adds result
columns. Input columns pass through unchanged unless overwritten by a result column with the same name.
"""

import sys

from pyspark import cloudpickle

from wardlake.llm.chunk_dedup import remove_repeated_chunks
from wardlake.llm.decontamination import decontaminate, find_contamination
from wardlake.llm.embedding_dedup import link_embeddings
from wardlake.llm.jaccard import (
    count_jaccard_links,
    drop_near_duplicates,
    jaccard_components,
)
from wardlake.llm.language_model import (
    score_language_model,
    score_unigram_baseline,
    train_language_model,
)
from wardlake.llm.licences import scan_licences, train_licence_model
from wardlake.llm.piece_model import PieceModel
from wardlake.llm.pieces import decode_pieces, encode_pieces
from wardlake.llm.quality import score_quality, train_quality_model
from wardlake.llm.suffix_dedup import remove_repeated_substrings
from wardlake.llm.token_counts import apply_edits, count_tokens

__all__ = [
    "PieceModel",
    "apply_edits",
    "count_jaccard_links",
    "count_tokens",
    "decode_pieces",
    "decontaminate",
    "drop_near_duplicates",
    "encode_pieces",
    "find_contamination",
    "jaccard_components",
    "link_embeddings",
    "remove_repeated_chunks",
    "remove_repeated_substrings",
    "scan_licences",
    "score_language_model",
    "score_quality",
    "score_unigram_baseline",
    "train_language_model",
    "train_licence_model",
    "train_quality_model",
]

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
