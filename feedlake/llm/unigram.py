"""Encode and decode SentencePiece token ids with a unigram language model (Kudo, 2018).

Each text is prefixed with a space and segmented into the pieces with the highest total log score. The
marker ``▁`` in a piece represents a space. Out-of-vocabulary characters, including a literal ``▁``,
fall back to UTF-8 byte pieces. Texts aren't normalised, so the round trip is lossless.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.columns import expand_struct
from feedlake.llm.double_array import DoubleArrayTrie
from feedlake.llm.tasks import (
    binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    map_chunks,
    prepare_tasks,
)

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# A character encoded with byte fallback scores this much below the least likely piece.
FALLBACK_PENALTY = 10.0
# Segments longer than this many bytes, such as a row of dashes, are too rare to be worth vectorising.
LONG_STRETCH = 256


class Piece(NamedTuple):
    """A vocabulary entry. Byte pieces use the format ``<0x0A>``."""

    text: str
    score: float
    kind: Literal["normal", "byte", "control", "unknown"] = "normal"


def read_pieces(model_file: str) -> list[Piece]:
    """Read the vocabulary from a SentencePiece model file, ordered by id.

    BPE model files store integer merge ranks instead of log scores. Their pieces are assigned Zipf log
    probabilities in id order, so the ids match the original model but the segmentation may differ.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def get_kind(i: int) -> str:
        if model.is_control(i) or model.is_unused(i):
            return "control"
        return (
            "byte"
            if model.is_byte(i)
            else "unknown" if model.is_unknown(i) else "normal"
        )

    pieces = [
        Piece(model.id_to_piece(i), model.get_score(i), get_kind(i))
        for i in range(len(model))
    ]
    normal_ids = [i for i, piece in enumerate(pieces) if piece.kind == "normal"]
    if all(pieces[i].score.is_integer() for i in normal_ids):
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        for i, score in zip(
            normal_ids, np.log(zipf_weights / zipf_weights.sum()).tolist()
        ):
            pieces[i] = pieces[i]._replace(score=score)
    return pieces


class UnigramModel:
    """A unigram tokenizer backed by arrays indexed by piece id. An extra final id is the ``no_piece`` sentinel."""

    def __init__(self, pieces: Sequence[Piece]):
        piece_bytes = [_piece_to_bytes(piece) for piece in pieces]
        piece_to_id = {
            piece_bytes[i]: i
            for i, piece in enumerate(pieces)
            if piece.kind == "normal"
        }
        byte_to_id = {
            piece_bytes[i][0]: i
            for i, piece in enumerate(pieces)
            if piece.kind == "byte"
        }
        if len(byte_to_id) != 256:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")

        self.no_piece = len(pieces)
        self.trie = DoubleArrayTrie(piece_to_id)
        self.spellings = pa.array(
            [*piece_bytes, UNKNOWN_TEXT.encode()], pa.large_binary()
        )
        self.lengths = np.array([*map(len, piece_bytes), 0], np.int32)
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self.scores = np.array([*(piece.score for piece in pieces), -np.inf])
        fallback_score = (
            self.scores[list(piece_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        is_continuation_byte = np.arange(256) >> 6 == 0b10
        self.scores[self.byte_ids] = np.where(is_continuation_byte, 0, fallback_score)

        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self.joined = np.tile(is_continuation_byte, (256, 1))
        for encoded_piece in piece_to_id:
            self.joined[list(encoded_piece[:-1]), list(encoded_piece[1:])] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids.

        Every segmentation has a boundary between two bytes that are never adjacent within a piece. The
        segments between these boundaries, mostly words, are therefore deduplicated and encoded independently.
        """
        filled = texts.fill_null("")
        data, text_offsets = to_byte_buffer(
            pc.if_else(
                pc.equal(filled, ""), filled, pc.binary_replace_slice(filled, 0, 0, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        ids = self._best_paths(*to_byte_buffer(segments.dictionary)).take(
            segments.indices
        )
        token_offsets = ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < self.no_piece)
        data, offsets = to_byte_buffer(
            self.spellings.take(np.where(in_vocab, flat_ids, self.no_piece))
        )
        text_bytes = binary_array(
            data,
            offsets[
                sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        texts = [
            raw.decode(errors="replace").removeprefix(" ")
            for raw in text_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each segment's Viterbi path, using a backward pass to pick the best piece at each position."""
        sizes = np.diff(offsets)
        limits = np.repeat(offsets[1:], sizes)
        is_long = sizes > LONG_STRETCH
        lattice = self._lattice(data, limits)
        best_ids = self._choose_in_step(lattice, offsets[1:][~is_long], sizes[~is_long])
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            best_ids[start:end] = self._choose_alone(lattice[start:end])

        on_path = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            on_path[positions] = True
            next_positions = positions + self.lengths[best_ids[positions]]
            positions = next_positions[next_positions < limits[positions]]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(on_path)[offsets].astype(np.int32), best_ids[on_path]
        )

    def _choose_in_step(
        self, lattice: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the best piece id per position, vectorised over positions equally far from their segment's end."""
        best_scores = np.zeros(len(lattice) + 1)
        best_ids = np.empty(len(lattice), np.int32)
        ends = ends[np.argsort(-sizes)]
        num_longer_than = len(sizes) - np.cumsum(np.bincount(sizes))
        for remaining in range(1, len(num_longer_than)):
            positions = ends[: num_longer_than[remaining - 1]] - remaining
            candidates = lattice[positions, : remaining + 1]
            lengths = self.lengths[candidates]
            totals = self.scores[candidates] + np.where(
                lengths < remaining, best_scores[positions[:, None] + lengths], 0
            )
            best_indices = np.arange(len(positions)), totals.argmax(axis=1)
            best_scores[positions], best_ids[positions] = (
                totals[best_indices],
                candidates[best_indices],
            )
        return best_ids

    def _choose_alone(self, lattice: np.ndarray) -> list[int]:
        """Return the best piece id per position for a single segment, using a scalar loop."""
        scores = memoryview(self.scores)
        lengths = memoryview(self.lengths)
        best_scores = [-np.inf] * len(lattice) + [0.0]
        best_ids = [self.no_piece] * len(lattice)
        for position in reversed(range(len(lattice))):
            for piece_id in lattice[position].tolist():
                if (
                    total := scores[piece_id]
                    + best_scores[position + lengths[piece_id]]
                ) > best_scores[position]:
                    best_scores[position], best_ids[position] = total, piece_id
        return best_ids

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the piece ids starting at each position: the byte piece, then other matches, shortest first."""
        matches = list(self.trie.matches(data, limits))
        num_candidates = np.ones(len(data), np.int32)
        columns = []
        for positions, _ in matches:
            columns.append(num_candidates[positions])
            num_candidates[positions] += 1
        lattice = np.full(
            (len(data), num_candidates.max(initial=1)), self.no_piece, np.int32
        )
        lattice[:, 0] = self.byte_ids[data]
        for (positions, ids), column in zip(matches, columns):
            lattice[positions, column] = ids
        return lattice


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == "byte":
        return bytes([int(piece.text[1:-1], 16)])
    return (
        {"control": "", "unknown": UNKNOWN_TEXT}
        .get(piece.kind, piece.text.replace(SPACE_MARKER, " "))
        .encode()
    )


def encode(
    docs: DataFrame, model: UnigramModel, text: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each full text, adding or replacing the ``ids`` and ``n_tokens`` columns.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` indicates whether the result
    matches the text. An empty text gives an empty list of ids, and a null text gives null. Ties between
    segmentations go to the one that starts with the shorter piece. Each row, including duplicates, is
    encoded independently without a shuffle. Empty input produces empty output.
    """
    prepare_tasks(docs.sparkSession)
    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return expand_struct(
        docs,
        map_chunks(
            functools.partial(_encode_batch, model=model, verify=verify), text, schema
        ),
    )


def _encode_batch(texts: pa.Array, model: UnigramModel, verify: bool) -> pa.Array:
    ids = model.encode(texts)
    fields = {"ids": ids, "n_tokens": pc.list_value_length(ids).cast(pa.int64())}
    if verify:
        fields["round_trip"] = pc.equal(model.decode(ids), texts).fill_null(True)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decode(rows: DataFrame, model: UnigramModel, ids: str = "ids") -> DataFrame:
    """Decode token ids, adding or replacing the ``text`` column. Null lists decode to null.

    Control pieces are skipped, null and unknown ids decode to ``⁇``, and invalid UTF-8 bytes become U+FFFD.
    """
    prepare_tasks(rows.sparkSession)
    return rows.withColumn("text", map_chunks(model.decode, F.col(ids), "string"))
