"""Identify a text's language by finding the Zstandard dictionary that compresses it best.

Null ids, long texts, duplicate rows, empty tables and column collisions: see :mod:`sunsieve.llm`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsieve.llm.arrays import list_sums, lengths_to_offsets, concat_ranges
from sunsieve.llm.batches import Columns, chunked_udf
from sunsieve.llm.corpus import with_struct_fields
from sunsieve.llm.words import from_byte_buffers, to_byte_buffers

UNDETERMINED = "und"

# Compress long texts in chunks, or back-references within the text would outweigh the dictionary.
_CHUNK_BYTES = 2048
# Zero-pad shorter chunks, or Zstandard would store them uncompressed with every dictionary.
_MIN_BYTES = 256
_COMPRESSION_LEVEL = 4
# Softmax temperature: this many extra compressed bytes lower a language's odds by a factor of e.
_BYTES_PER_NAT = 2.0
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_RESULT_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


def train_dictionaries(
    docs: DataFrame,
    max_samples: int = 256,
    sample_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` value from samples of its documents.

    Each dictionary has at most ``max_samples`` passages of ``sample_chars`` characters, taken from
    the middle of their texts. Sampling is hash-based, so row order and duplicates have no effect.
    Rows with no language or no letters are ignored. More than ``max_languages`` languages raise
    ``ValueError``, which bounds the data collected to the driver and sent to tasks.
    """
    start = f"greatest((length(text) - {sample_chars}) DIV 2, 0) + 1"
    passages = (
        docs.selectExpr(
            "lang", f"make_valid_utf8(substr(text, {start}, {sample_chars})) AS text"
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(F.xxhash64("text"), F.lit(max_samples)).alias("cell"))
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .limit(max_languages * max_samples + 1)
        .toArrow()
        .sort_by("cell")
    )
    passages_by_lang: dict[str, list[bytes]] = {}
    normalised = _normalise(passages["text"].combine_chunks())
    for language, passage in zip(passages["lang"].to_pylist(), normalised.to_pylist()):
        passages_by_lang.setdefault(language, []).append(passage)
    if len(passages_by_lang) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    return {
        language: b"".join(passages_by_lang[language])
        for language in sorted(passages_by_lang)
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Compress each full text with every dictionary and pick the language with the smallest output.

    Adds ``lang_pred``, its ``score`` from 0 to 1, ``margin`` (the relative size reduction over the
    runner-up; 1 if there is none) and ``rejected``, which is true below ``min_margin``. Ties go to
    the first language in sorted order, with margin 0. Texts that are null or have no letters, or
    all texts if ``dictionaries`` is empty, are labelled ``und`` with score 0 and rejected.
    """
    classifier = _Classifier(dict(sorted(dictionaries.items())), min_margin)
    return with_struct_fields(
        docs,
        chunked_udf(classifier.classify, _RESULT_SCHEMA)(F.make_valid_utf8("text")),
    )


@dataclass
class _Classifier:
    dictionaries: dict[str, bytes]
    min_margin: float

    def classify(self, texts: pa.Array) -> Columns:
        label_idx, (score, margin) = np.zeros(len(texts), int), np.zeros(
            (2, len(texts))
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = has_letters.to_numpy(zero_copy_only=False) & bool(
            self.dictionaries
        )
        if is_scorable.any():
            sizes = self._compressed_sizes(_normalise(texts.filter(has_letters)))
            label_idx[is_scorable] = 1 + sizes.argmin(axis=0)
            sizes.sort(axis=0)
            score[is_scorable] = 1 / np.exp((sizes[0] - sizes) / _BYTES_PER_NAT).sum(
                axis=0
            )
            margin[is_scorable] = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else 1
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.dictionaries]).take(label_idx),
            "score": score,
            "margin": margin,
            "rejected": ~is_scorable | (margin < self.min_margin),
        }

    def _compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with shape (languages, texts)."""
        data, offsets = to_byte_buffers(texts)
        lengths = np.diff(offsets)
        counts = -(-lengths // _CHUNK_BYTES)
        relative_starts = (
            concat_ranges(0, counts)
            * np.repeat(lengths, counts)
            // np.repeat(counts, counts)
        )
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], counts) + relative_starts, len(data)
        )
        chunks = [
            chunk.ljust(_MIN_BYTES, b"\0")
            for chunk in from_byte_buffers(data, chunk_offsets).to_pylist()
        ]
        sizes = [
            [len(compressor.compress(chunk)) for chunk in chunks]
            for compressor in self._compressors
        ]
        return np.stack(
            [list_sums(np.array(row), lengths_to_offsets(counts)) for row in sizes]
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_make_compressor(content) for content in self.dictionaries.values()]


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with ``content`` as its dictionary and minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalise(texts: pa.Array) -> pa.Array:
    """Lowercase, collapse spaces, and drop ASCII digits and punctuation (weak language signals)."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = data == 32
    is_extra_space[1:] &= data[:-1] == 32
    is_extra_space[offsets[:-1]] = False
    return from_byte_buffers(
        data[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )
