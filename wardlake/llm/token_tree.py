"""A segment tree of token counts that supports edits without re-encoding the whole text.

Each leaf is a sequence of complete pre-tokens. Byte-level BPE never merges across pre-tokens, so the leaf
counts sum to the text's token count. Each node stores the character and token counts of its subtree.
"""

import base64
import os
from functools import cached_property
from pathlib import Path

import regex
import tiktoken

LEAF_CHARS = 512

# Pre-tokenization pattern for GPT-2 style vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches pre-token boundaries that depend only on the two adjacent characters.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[\p{L}\p{N}])(?=\p{P})"
)
_LONG_WHITESPACE_PATTERN = regex.compile(r"(\p{White_Space}{1024,})(?!\P{White_Space})")


def read_ranks(path: str | None = None) -> bytes:
    """Read a tiktoken rank file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ).read_bytes()


class TokenCounter:
    """Counts tokens using the contents of a rank file. Special token strings are encoded as ordinary text."""

    def __init__(self, ranks: bytes):
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "text",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pre-token",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def __call__(self, text: str) -> int:
        if len(text) < 2048:
            return len(self._encoding.encode_ordinary(text))
        # Encode very long whitespace runs separately, as the pattern's lookahead overflows tiktoken's stack on them.
        parts = _LONG_WHITESPACE_PATTERN.split(text)
        n_text_tokens = sum(
            len(self._encoding.encode_ordinary(part)) for part in parts[::2]
        )
        return n_text_tokens + sum(
            len(self._unsplit.encode_ordinary(run)) for run in parts[1::2]
        )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text at the first safe boundary after every ``leaf_chars`` characters."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + leaf_chars)
        end = boundary.start() if boundary else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a complete binary sum tree as a list, with the root at 1 and the children of node n at 2n and 2n + 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _store(nodes: list[int], first: int, last: int, leaves: list[int]) -> None:
    """Replace the leaves from node ``first`` to ``last`` inclusive, and recompute their ancestors' sums."""
    free_slots = last - first + 1 - len(leaves)
    if free_slots < 0:
        all_leaves = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
        nodes[:] = _build_sum_tree([leaf for leaf in all_leaves if leaf])
        return
    nodes[first : last + 1] = leaves + [0] * free_slots
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]


class TokenTree:
    """A ``text`` with parallel segment trees of its character counts (``chars``) and token counts (``tokens``)."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text = text
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def build(cls, text: str, counter: TokenCounter, leaf_chars: int) -> "TokenTree":
        leaves = split_into_leaves(text, leaf_chars)
        return cls(
            text,
            _build_sum_tree(list(map(len, leaves))),
            _build_sum_tree(list(map(counter, leaves))),
        )

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, len(self.text) - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def edit(
        self,
        start: int,
        length: int,
        replacement: str,
        counter: TokenCounter,
        leaf_chars: int,
    ) -> int:
        """Replace ``length`` characters at ``start``, and return the number of characters re-encoded.

        Re-encodes the leaves covering the edit plus one character on either side. The characters adjacent
        to that region's boundaries are therefore unchanged, so the boundaries remain safe.
        """
        start = max(min(start, len(self.text)), 0)
        end = min(start + max(length, 0), len(self.text))
        (first, first_start), (last, last_start) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            self.text[first_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last]]
        )
        # Let leaves double in length before adding more, because adding leaves requires rebuilding the tree.
        chars_per_leaf = -(-len(region) // (last - first + 1))
        leaves = split_into_leaves(
            region,
            (
                chars_per_leaf
                if leaf_chars < chars_per_leaf <= 2 * leaf_chars
                else leaf_chars
            ),
        )
        _store(self.chars, first, last, list(map(len, leaves)))
        _store(self.tokens, first, last, list(map(counter, leaves)))
        self.text = self.text[:start] + replacement + self.text[end:]
        return len(region)
