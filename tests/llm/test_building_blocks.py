from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halocline.llm import _shards
from halocline.llm._blocks import rebatch_by_bytes
from halocline.llm._scratch import working_tables
from halocline.llm._words import (
    SPLIT_ISOLATE_PUNCTUATION,
    SPLIT_DROP_PUNCTUATION,
    TokenizedTexts,
    window_hashes,
)
from halocline.workspace import get_shared_folder
from tests.llm.samples import plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x00\x1c.,'_Aab1é😀 ", max_size=60), max_size=6
)


def group_words_by_text(tokens: TokenizedTexts) -> list[list[str]]:
    words = [value.decode().removesuffix(" ") for value in tokens.values().to_pylist()]
    return [words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(["before", *texts], pa.string())[1:]
    assert group_words_by_text(TokenizedTexts(array)) == list(map(spaced_words, texts))
    assert group_words_by_text(
        TokenizedTexts(array, SPLIT_DROP_PUNCTUATION, lower=True)
    ) == list(map(plain_words, texts))


def test_isolates_punctuation_as_separate_tokens():
    tokens = TokenizedTexts(pa.array(["Go!! a-é |"]), SPLIT_ISOLATE_PUNCTUATION)
    assert tokens.pick(np.arange(len(tokens))) == "Go !! a - é |".encode().split()


def test_hashes_distinguish_words_of_varying_length():
    words = {"x" * n + suffix for n in range(70) for suffix in ("a", "b", "\0", "\0\0")}
    hashes = (
        TokenizedTexts(pa.array([" ".join(words), "\n".join(words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(letters, width):
    hashes = window_hashes(
        TokenizedTexts(pa.array([" ".join(letters)])).hashes(), width
    )
    windows = [tuple(letters[i : i + width]) for i in range(len(letters) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


@given(st.lists(st.lists(st.integers(0, 900), max_size=8), max_size=5))
def test_rebatching_respects_byte_limit_and_preserves_rows(sizes):
    batches = [
        pa.record_batch({"t": pa.array(["x" * n for n in s], pa.string())})
        for s in sizes
    ]
    actual = [
        [len(text) for text in block["t"].to_pylist()]
        for block in rebatch_by_bytes(batches, "t", 700)
    ]
    assert sum(actual, []) == sum(sizes, [])
    assert all(
        len(block) == 1 or 0 < len(block) and sum(block) <= 700 for block in actual
    )


@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_sharding_round_trip_preserves_records(rows):
    records = np.array(rows, [("shard", "i4"), ("value", "i8")])
    sharded = _shards.scatter_to_shards(records, records["shard"])
    assert sharded["shard"].to_pylist() == sorted({shard for shard, _ in rows})
    assert _shards.deserialize_records(
        sharded["cell"], records.dtype
    ).tolist() == sorted(rows, key=lambda r: r[0])


def test_working_tables_clean_up_only_their_own_folder_on_error(spark):
    shared_folder = Path(get_shared_folder(spark))
    initial_entries = set(shared_folder.iterdir())
    with pytest.raises(ZeroDivisionError), working_tables(spark, "trial") as save:
        assert save(spark.range(3)).count() == 3
        assert len(set(shared_folder.iterdir()) - initial_entries) == 1
        raise ZeroDivisionError
    assert set(shared_folder.iterdir()) == initial_entries
