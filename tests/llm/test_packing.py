import os
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halocline.llm import _tokens, jobs
from halocline.llm.chat import EVENT_TYPES, format_conversations
from halocline.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from tests.llm import samples
from tests.llm.samples import make_documents_df, generate_text
from tests.support.compare import as_dicts

EOS_TOKEN_ID = 2


def get_tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_encoders(name: str = jobs.TOKENIZER_FILE):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), _tokens.TokenEncoder(tokenizer_json)


def encode_text(text, name: str = jobs.TOKENIZER_FILE) -> list[int]:
    return both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def group_segments(segments, key: str, order: str) -> dict:
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[order]):
        groups[segment[key]].append(segment)
    return groups


def assert_contiguous(segments, offset_col: str) -> int:
    boundaries = np.cumsum([0, *(segment["length"] for segment in segments)])
    assert [segment[offset_col] for segment in segments] == boundaries[:-1].tolist()
    return boundaries[-1]


def validate_sequences(segments, limits: SequenceLimits) -> dict:
    sequences = group_segments(segments, "sequence_id", "offset")
    for sequence in sequences.values():
        assert assert_contiguous(sequence, "offset") <= limits.tokens
        assert len(sequence) <= limits.segments
        assert sum(segment["n_loss"] for segment in sequence) <= limits.loss_tokens
    return sequences


def unpack_token_ids(segments) -> list[int]:
    return np.frombuffer(
        b"".join(segment["token_ids"] for segment in segments), "<u4"
    ).tolist()


def get_loss_tokens(segments) -> list[int]:
    mask = b"".join(segment["loss_mask"] for segment in segments)
    return [
        token
        for token, has_loss in zip(unpack_token_ids(segments), mask, strict=True)
        if has_loss
    ]


FRAGMENTS = [*" \t\n\x0b\x1c\x85 ́ΣİA1.'é😀\0", "'s", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_word_cache_does_not_change_token_ids(name, texts):
    encoder = both_encoders(name)[1]
    assert encoder.word_by_word == (name == jobs.TOKENIZER_FILE)
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_text(text, name) for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(_tokens, "_MAX_REMEMBERED_IDS", 50)
    for text in (generate_text(seed, 30, vocabulary=40) for seed in range(5)):
        assert both_encoders()[1].encode(pa.array([text]))[0].tolist() == encode_text(
            text
        )


@pytest.mark.parametrize("max_gap", [None, 0])
def test_instruction_data_round_trips_within_sequence_limits(spark, max_gap):
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=128)
    rows = [(n, "a " * (n * 7 % 90), "b " * (n * n % 60)) for n in range(1500)]
    rows += [(-1, "a " * 700, "b " * 300), (-2, None, None)]
    examples = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(1)
    segments = as_dicts(
        pack_examples(
            examples, get_tokenizer_path(), EOS_TOKEN_ID, limits, "question", max_gap
        )
    )

    by_example = group_segments(segments, "doc_id", "start")
    for doc_id, prompt, text in rows:
        doc_segments, response_ids = by_example[doc_id], [
            *encode_text(text),
            EOS_TOKEN_ID,
        ]
        assert unpack_token_ids(doc_segments) == encode_text(prompt) + response_ids
        assert assert_contiguous(doc_segments, "start") == doc_segments[0]["doc_tokens"]
        mask = [
            i >= s["length"] - s["n_loss"]
            for s in doc_segments
            for i in range(s["length"])
        ]
        assert mask == [False] * len(encode_text(prompt)) + [True] * len(response_ids)
        assert get_loss_tokens(doc_segments) == response_ids
        assert len(doc_segments) == 1 or max_gap == 0 or doc_id == -1

    totals = np.array(
        [(segment["length"], 1, segment["n_loss"]) for segment in segments]
    ).sum(axis=0)
    assert len(validate_sequences(segments, limits)) <= 1.1 * max(totals / limits)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_conversation_loss_mask_covers_exactly_assistant_turns_and_eos(spark, name):
    # The conversation turns are synthetic.
    limits = SequenceLimits(tokens=512, segments=8, loss_tokens=96)
    roles = ["user", "assistant"]
    conversations = {
        n: [generate_text(n * 9 + turn, n * turn % 23) for turn in range(1 + n % 7)]
        for n in range(200)
    }
    events = [
        (n, turn, turn, 0, "message", roles[turn % 2], text)
        for n, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    rendered = format_conversations(spark.createDataFrame(events, list(EVENT_TYPES)))
    examples = rendered.withColumnRenamed("conv_id", "doc_id")
    packed = pack_examples(
        examples,
        get_tokenizer_path(name),
        EOS_TOKEN_ID,
        limits,
        loss_spans="loss_spans",
    )

    segments = as_dicts(packed)
    validate_sequences(segments, limits)
    assert all(segment["n_loss"] == sum(segment["loss_mask"]) for segment in segments)
    by_conversation = group_segments(segments, "doc_id", "start")
    for n, texts in conversations.items():
        response_ids = [
            token for text in texts[1::2] for token in encode_text(text, name)
        ]
        assert get_loss_tokens(by_conversation[n]) == [*response_ids, EOS_TOKEN_ID]


def test_edge_case_loss_spans(spark):
    cases = [
        (None, "a b c d e"),
        ([], ""),
        ([(8, 99), (-5, 1)], "a e"),
        ([(2, 5), (2, 5), (4, 7), (4, 5)], "b c d"),
        ([None, (None, 3), (6, 2), (4, 5), (50, 60)], "c"),
    ]
    rows = [(n, "q", "a b c d e", spans) for n, (spans, _) in enumerate(cases)]
    schema = "doc_id long, asked string, text string, marked array<struct<start int, end int>>"
    examples = spark.createDataFrame(rows, schema).coalesce(1)
    packed = pack_examples(
        examples,
        get_tokenizer_path(),
        EOS_TOKEN_ID,
        prompt="asked",
        loss_spans="marked",
    )
    by_example = group_segments(as_dicts(packed), "doc_id", "start")
    for n, (_, loss_text) in enumerate(cases):
        assert unpack_token_ids(by_example[n]) == [
            *encode_text("q a b c d e"),
            EOS_TOKEN_ID,
        ]
        assert get_loss_tokens(by_example[n]) == [*encode_text(loss_text), EOS_TOKEN_ID]


def test_packs_prompt_heavy_and_loss_heavy_examples_together(spark):
    # Packing by length alone would place one kind of example first and need a third more sequences.
    rows = [(n, "a " * 49, "") for n in range(10)] + [
        (n, "a", "b " * 47) for n in range(10, 20)
    ]
    examples = spark.createDataFrame(
        rows, "doc_id long, prompt string, text string"
    ).coalesce(1)
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    segments = as_dicts(
        pack_examples(examples, get_tokenizer_path(), EOS_TOKEN_ID, limits, "prompt")
    )
    assert len(validate_sequences(segments, limits)) == 10


def test_packs_and_assembles_edge_case_rows(spark, tiny_blocks):
    documents = samples.make_edge_case_documents()
    docs = samples.with_clashing_columns(make_documents_df(spark, documents))
    result = pack_examples(docs, get_tokenizer_path(), EOS_TOKEN_ID)
    segments = as_dicts(result)
    examples = [(i, [*encode_text(text), EOS_TOKEN_ID]) for i, text in documents]
    expected = [
        (i, ids[start : start + 4096])
        for i, ids in examples
        for start in range(0, len(ids), 4096)
    ]
    actual = [
        (segment_row["doc_id"], unpack_token_ids([segment_row]))
        for segment_row in segments
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    sequences = validate_sequences(segments, SequenceLimits())
    for row in as_dicts(assemble_sequences(result, 4096, pad_id=7)):
        sequence = sequences.pop(row["sequence_id"])
        assert (
            unpack_token_ids([row]) == (unpack_token_ids(sequence) + [7] * 4096)[:4096]
        )
        assert get_loss_tokens([row]) == unpack_token_ids(sequence)
        assert [segment["doc_id"] for segment in row["segments"]] == [
            s["doc_id"] for s in sequence
        ]
    assert not sequences


def test_empty_table(spark):
    assert (
        pack_examples(
            make_documents_df(spark, []), get_tokenizer_path(), EOS_TOKEN_ID
        ).collect()
        == []
    )


def test_job_packs_all_tokens_with_minimal_padding(spark, realistic):
    segments = as_dicts(jobs.packed_sequences(spark, realistic))
    by_document = group_segments(segments, "doc_id", "start")
    for doc_id, text in samples.read_stored_rows(
        realistic, "documents", "doc_id", "text"
    ):
        ids = np.array([*encode_text(text), EOS_TOKEN_ID], "<u4")
        assert assert_contiguous(by_document[doc_id], "start") == len(ids)
        for segment in by_document[doc_id]:
            assert segment["ids_crc32"] == zlib.crc32(
                ids[segment["start"] :][: segment["length"]]
            )
    n_full = len(validate_sequences(segments, jobs.SEQUENCE_LIMITS)) - 1
    assert sum(segment["length"] for segment in segments) > 0.995 * 4096 * n_full
