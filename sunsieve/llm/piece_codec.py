"""Encode and decode texts with a SentencePiece model.

The distinct words in each chunk are concatenated and indexed with a suffix array. A binary search
for each piece finds the lattice edges, and the best paths give each word's segmentation.

See :mod:`sunsieve.llm` for null ids, long texts, duplicate rows, empty tables and column conflicts.
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sunsieve.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
)
from sunsieve.llm.batches import Columns, chunked_udf
from sunsieve.llm.corpus import with_struct_fields
from sunsieve.llm.piece_lattice import (
    NO_PIECE,
    UnigramRelaxation,
    BpeRelaxation,
    best_paths,
)
from sunsieve.llm.suffix_array import SuffixArray
from sunsieve.llm.words import from_byte_buffers, to_byte_buffers

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Larger chunks have a lower proportion of distinct words to encode.
_CHUNK_BYTES = 8 << 20
_LATTICE_BYTES = 3 << 16
_DECODE_BATCH_SIZE = 1 << 18


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. A null or empty text produces no tokens.

    Special tokens are neither added nor recognised. With ``verify``, ``round_trip`` reports whether
    the ids decode to the original text, which holds unless the model's normalisation changed it.
    """

    def encode(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        columns = {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if verify:
            columns["round_trip"] = pc.equal(
                model.decode(ids), texts.fill_null("").cast(pa.binary())
            )
        return columns

    schema = "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return with_struct_fields(
        docs, chunked_udf(encode, schema, _CHUNK_BYTES)(F.make_valid_utf8("text"))
    )


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null or empty array gives an empty string.

    Control tokens are dropped, null or out-of-range ids decode as the unknown piece, and invalid
    UTF-8 bytes become replacement characters.
    """
    decode_udf = chunked_udf(lambda ids: {"text": model.decode(ids)}, "text binary")
    decoded = with_struct_fields(df, decode_udf(F.col("token_ids").cast("array<long>")))
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a unigram or BPE model from a local file. The file is only needed on the driver."""
    model_bytes = Path(path).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    piece_types = proto.SentencePiece
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    pieces, surfaces, byte_ids = {}, [], {}
    for piece_id, entry in enumerate(proto.pieces):
        surface = entry.piece.replace(_SPACE_MARK, " ").encode()
        if entry.type == piece_types.NORMAL:
            pieces[surface.decode()] = piece_id
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surface = trainer.unk_surface.encode() * (entry.type == piece_types.UNKNOWN)
        else:
            raise ValueError("user-defined and unused pieces are not supported")
        surfaces.append(surface)
    if any(
        " " in piece.lstrip(" ") or not pieces.keys() >= set(piece) for piece in pieces
    ):
        raise ValueError(
            "pieces must lie within words and consist of characters that are pieces"
        )

    scores = np.array([entry.score for entry in proto.pieces])
    if trainer.model_type == trainer.BPE:
        rule = BpeRelaxation(pieces, scores)
        pieces = rule.reachable
    elif trainer.model_type == trainer.UNIGRAM:
        rule = UnigramRelaxation(scores)
    else:
        raise ValueError("only unigram and byte-pair models are supported")
    needs_normaliser = (
        normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
    )
    return PieceModel(
        pieces,
        rule,
        surfaces,
        trainer.unk_id,
        [byte_ids[byte] for byte in range(256)] if trainer.byte_fallback else None,
        " " * normaliser.add_dummy_prefix,
        model_bytes if needs_normaliser else None,
    )


class PieceModel:
    """A loaded tokeniser. ``normaliser`` is the serialised model if it has normalisation rules."""

    def __init__(
        self,
        pieces: dict[str, int],
        rule: UnigramRelaxation | BpeRelaxation,
        surfaces: list[bytes],
        unk_id: int,
        byte_ids: list[int] | None,
        prefix: str,
        normaliser: bytes | None,
    ) -> None:
        self._rule = rule
        self._unknown = unk_id
        self._byte_ids = byte_ids
        self._prefix = prefix
        self._normaliser = normaliser
        self._surfaces = pa.array(surfaces, pa.binary())
        self._ids = np.array(list(pieces.values()))
        self._code_points = (
            np.array(list(pieces)).view(np.int32).reshape(len(pieces), -1)
        )
        self._lengths = np.zeros(len(surfaces), np.int64)
        self._lengths[self._ids] = [len(piece) for piece in pieces]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = to_byte_buffers(self._normalise(texts.fill_null("")))
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= data != ord(" ")
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        chunks = [
            self._encode_words(words.dictionary[start:end])
            for start, end in chunk_ranges(
                to_byte_buffers(words.dictionary)[1], _LATTICE_BYTES
            )
        ]
        ids = pa.concat_arrays(chunks or [pa.array([], pa.list_(pa.int32()))]).take(
            words.indices
        )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ranges = chunk_ranges(offsets, _DECODE_BATCH_SIZE)
        chunks = [
            self._decode(ids[start:end], offsets[start : end + 1])
            for start, end in ranges
        ]
        return pa.concat_arrays(chunks or [pa.array([], pa.binary())])

    def _decode(self, id_lists: pa.ListArray, offsets: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, token_offsets = to_byte_buffers(self._surfaces.take(ids))
        text_offsets = token_offsets[offsets - offsets[0]]
        text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        is_piece = (
            self._lengths[ids[np.searchsorted(token_offsets, text_starts, "right") - 1]]
            > 0
        )
        prefix_positions = text_starts[
            is_piece & (data[text_starts] == ord(" ")) & bool(self._prefix)
        ]
        return from_byte_buffers(
            np.delete(data, prefix_positions),
            text_offsets - np.searchsorted(prefix_positions, text_offsets),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._normaliser:
            normalised = pa.array(
                [self._processor.normalize(text) for text in texts.to_pylist()]
            )
        else:
            prefix = pc.if_else(pc.equal(texts, ""), "", self._prefix)
            normalised = pc.binary_join_element_wise(
                prefix, texts.cast(pa.string()), ""
            )
        return pc.replace_substring(normalised, _SPACE_MARK, " ")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._normaliser)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = to_byte_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = np.searchsorted(char_starts, byte_offsets)

        # Assign symbol ids to the characters in this chunk that are pieces; -1 marks the others.
        alphabet = np.intersect1d(
            np.flatnonzero(np.bincount(code_points)), self._code_points[:, 0]
        )
        symbol_lookup = np.full(
            max(code_points.max(), self._code_points.max()) + 1, -1, np.int32
        )
        symbol_lookup[alphabet], symbol_lookup[0] = 1 + np.arange(len(alphabet)), 0
        symbols = np.maximum(symbol_lookup[code_points], 0)
        patterns = symbol_lookup[self._code_points]
        candidates = np.flatnonzero(patterns.min(axis=1) >= 0)

        text = np.insert(symbols, offsets[1:], 0)
        pattern_indices, match_starts = SuffixArray(
            text, patterns.shape[1]
        ).occurrences(patterns[candidates])
        relaxation = self._rule.relaxation(len(text))
        ids_by_end = best_paths(
            match_starts,
            self._ids[candidates][pattern_indices],
            self._lengths,
            len(text),
            relaxation,
        )
        ids_by_end = np.delete(ids_by_end, offsets[1:] + np.arange(len(words)))

        counts = (ids_by_end != NO_PIECE).astype(np.int64)
        unk_positions = np.flatnonzero(symbols == 0)
        if self._byte_ids:
            counts[unk_positions] = np.diff(char_starts)[unk_positions]
            fallback_ids = np.take(
                self._byte_ids,
                data[concat_ranges(char_starts[unk_positions], counts[unk_positions])],
            )
        else:
            counts[unk_positions] = (symbols[unk_positions - 1] != 0) | np.isin(
                unk_positions, offsets
            )
            fallback_ids = self._unknown
        ids = np.repeat(ids_by_end, counts).astype(np.int32)
        ids[ids == NO_PIECE] = fallback_ids
        return to_list_array(ids, lengths_to_offsets(list_sums(counts, offsets)))
