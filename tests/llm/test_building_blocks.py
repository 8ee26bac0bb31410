"""Tests for word splitting, hashing, parity sketches and duplicate key counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sunsieve.llm import repeats
from sunsieve.llm.arrays import mix64, lengths_to_offsets, parity_sketches
from sunsieve.llm.words import ALPHANUMERIC, NON_SPACE, rolling_hashes, split_words

hypothesis_settings = settings(max_examples=100, deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text() | st.text("aB \n\0", max_size=60), max_size=8)


@hypothesis_settings
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    for char_class, pattern in (
        (NON_SPACE, rb"\S+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        words = split_words(column, char_class, lower=True)
        flat = sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spellings().to_pylist() == flat
        assert (
            len(set(zip(flat, words.hashes())))
            == len(set(flat))
            == len(set(words.hashes()))
        )


@hypothesis_settings
@given(st.lists(st.integers(0, 2), min_size=6, max_size=200), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_are_equal(tokens, width):
    starts = np.arange(len(tokens) - width + 1)
    windows = [tuple(tokens[start : start + width]) for start in starts]
    hashes = rolling_hashes(mix64(np.array(tokens)), starts, width)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@hypothesis_settings
@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_sketch_distance_is_lower_bound_on_set_distance(left, right):
    hashes = mix64(np.array([*left, *right], np.int64))
    left_sketch, right_sketch = parity_sketches(
        hashes, lengths_to_offsets([len(left), len(right)]), 2
    ).view(np.uint64)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(left ^ right)


def test_salting_spreads_hot_key_across_partitions():
    keys = mix64(np.maximum(np.arange(30_000), 10_000))
    packed = repeats._salt_and_pack(repeats.Entries(keys, keys, {}), buckets=10)
    assert max(packed["keys"].value_lengths().to_pylist()) < 3300
    assert max(Counter(packed["keys"].flatten().to_pylist()).values()) == 1
    assert sum(packed["known"].flatten().to_pylist()) == 10_001


def test_key_counting_uses_single_shuffle(spark, capsys):
    texts = spark.range(5).selectExpr("string(id) AS text")
    repeats.find_duplicate_entries(
        texts, lambda batch: None, {"start": "int"}
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
