"""A SentencePiece BPE model, loaded as lookup tables for lattice encoding."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardlake.llm.arrays import Texts, lengths_to_offsets

# Maximum word length for lattice encoding.
MAX_WORD_BYTES = 62

_CACHED_BYTES = 1 << 16
_SPACE_MARK = "▁"
# Serialized protobuf "normalizer_spec { add_dummy_prefix: false }". Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def _trace_merges(piece: str, priorities: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its bytes, final merge last, or None if it is unreachable.

    Each merge is encoded as the priority of its result, with ties broken by the distance in bytes from
    the merged boundary to the end of the piece.
    """

    def score_merge(left: int, right: int, bytes_after: int) -> int:
        return priorities.get(piece[left:right], -1) * 2 * MAX_WORD_BYTES + bytes_after

    boundaries = list(range(len(piece) + 1))
    suffix_bytes = [len(piece[pos:].encode()) for pos in boundaries]
    multibyte_indices = [
        i for i, char in enumerate(piece) if not char.isascii() and char in priorities
    ]
    merges = [score_merge(i, i + 1, suffix_bytes[i] - 1) for i in multibyte_indices]
    while len(boundaries) > 2:
        best_score, pos = max(
            (score_merge(left, right, suffix_bytes[pos]), pos)
            for left, pos, right in zip(boundaries, boundaries[1:], boundaries[2:])
        )
        if best_score < 0:
            return None
        merges.append(best_score)
        boundaries.remove(pos)
    return merges


class PieceModel(NamedTuple):
    """The serialized model (``content``), the surface bytes of each id, and a word boundary lookup table.

    ``joinable`` indicates, for each pair of bytes, whether they are adjacent in any piece.
    """

    content: bytes
    surfaces: list[bytes]
    first_byte_id: int
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a BPE model that has byte fallback and no normalization other than adding a leading space.

        ``path`` defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``.
        """
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        first_byte_id = processor.piece_to_id("<0x00>")
        probe = " A\tﬁ  é "
        if not processor.is_byte(first_byte_id) or processor.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "Only models with byte fallback, a dummy prefix and no normalisation are supported"
            )

        def get_surface(piece_id: int) -> bytes:
            if processor.is_byte(piece_id):
                return bytes([piece_id - first_byte_id])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()

        surfaces = [get_surface(piece_id) for piece_id in range(len(processor))]
        byte_pairs = {
            pair
            for i, text in enumerate(surfaces)
            if i != processor.unk_id()
            for pair in zip(text, text[1:])
        }
        joinable = np.zeros((256, 256), bool)
        joinable[tuple(zip(*byte_pairs))] = True
        # Never split before a UTF-8 continuation byte, even if no piece contains the character.
        joinable[:, 0x80:0xC0] = True
        return cls(content, surfaces, first_byte_id, joinable)

    def pieces(self) -> pa.Table:
        """Return each ``piece`` reachable by BPE, with its ``id`` and the ``merges`` that build it.

        Subtracting the piece's end position from a merge gives a score that is higher for merges BPE applies
        earlier: by priority, then left to right. Bytes without a regular piece use their byte fallback piece.
        """
        processor = self.library()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            text.decode(): i
            for i, text in enumerate(self.surfaces)
            if not any(check(i) for check in special_checks)
        }
        ranks = np.unique(
            [processor.get_score(piece_id) for piece_id in piece_to_id.values()],
            return_inverse=True,
        )[1]
        priorities = dict(zip(piece_to_id, (ranks + 1).tolist()))
        pieces = {bytes([byte]): (self.first_byte_id + byte, []) for byte in range(256)}
        for text, piece_id in piece_to_id.items():
            if (merges := _trace_merges(text, priorities)) is not None:
                pieces[text.encode()] = (piece_id, merges)
        schema = pa.schema(
            {"piece": pa.binary(), "id": pa.int32(), "merges": pa.list_(pa.int32())}
        )
        return pa.table(
            [list(pieces), *map(list, zip(*pieces.values()))], schema=schema
        )

    def split_words(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece can span. Return the words and each text's offsets into them."""
        if _SPACE_MARK.encode() in Texts.of(column).data.tobytes():
            column = pc.replace_substring(column, _SPACE_MARK, " ")
        prefix = pc.if_else(pc.equal(column, ""), "", " ")
        data, offsets = Texts.of(
            pc.binary_join_element_wise(prefix, column.cast(pa.string()), "")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        for start in range(0, len(data), _CACHED_BYTES):
            chunk = data[start : start + _CACHED_BYTES + 1].astype(np.uint16)
            is_boundary[start + 1 : start + len(chunk)] = ~self.joinable.take(
                chunk[:-1] << 8 | chunk[1:]
            )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return Texts(data, starts).to_arrow(), np.searchsorted(starts, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space that encoding adds."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.surfaces)
        pieces = Texts.of(
            pa.array([*self.surfaces, b""]).take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        joined = Texts(
            pieces.data,
            pieces.offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        ).to_arrow()
        stripped = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )
        return pc.if_else(ids.is_null(), None, stripped)

    def library(self) -> SentencePieceProcessor:
        """Return a SentencePiece processor for single words, as a fallback for the few that exceed the lattice limits."""
        return SentencePieceProcessor(model_proto=self.content + _NO_DUMMY_PREFIX)
