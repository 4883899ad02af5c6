"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halocline.llm.chat import EVENT_TYPES, ChatTemplate, format_conversations
from tests.llm import samples
from tests.support.compare import as_dicts

TEMPLATE = ChatTemplate()
FRAGMENTS = [*"\\<>/\n😀", "turn>", "<turn>", "</turn>", "<text>"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def create_events_df(spark, events):
    return spark.createDataFrame(events, ", ".join(map(" ".join, EVENT_TYPES.items())))


def collect_conversations(parts) -> dict:
    conversations = {}
    for part in sorted(as_dicts(parts), key=lambda part: part["part"]):
        rendered, turns = part["text"], TEMPLATE.parse(part["text"])
        loss_texts = [
            TEMPLATE.unescape(rendered[s["start"] : s["end"]])
            for s in part["loss_spans"]
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert part["n_turns"] == len(turns)
        conversations.setdefault(part["conv_id"], []).extend(turns)
    return conversations


@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_escaping_prevents_turn_injection(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(rendered) == turns
    assert {rendered.count(marker) for marker in ("<turn>", "<text>", "</turn>")} == {
        len(turns)
    }
    loss_texts = [TEMPLATE.unescape(rendered[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("opening", ["<", "###", "<text>x", "<a\\>"])
def test_rejects_unescapable_markers(opening):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(opening=opening)


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_merges_deltas_edits_and_regenerations_into_final_messages(
    spark, turns_per_part
):
    history = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "Two and two?"),
        (2, "message", "assistant", "Four."),
        (3, "message", "user", "Thanks"),
        (1, "edit", None, "Two and three?"),
        (2, "delta", None, "arrives for an answer that is gone"),
        (2, "message", "assistant", ""),
        (2, "delta", None, "Six"),
        (2, "regenerate", None, None),
        (2, "delta", None, "Fi"),
        (2, "delta", None, "ve"),
        (2, "delta", None, "!"),
        (2, "delta", None, "!"),
        (0, "delete", None, None),
    ]
    events = [(1, seq, turn, 0, *rest) for seq, (turn, *rest) in enumerate(history)] * 2
    random.Random(0).shuffle(events)
    parts = format_conversations(
        create_events_df(spark, events), turns_per_part=turns_per_part
    )
    assert collect_conversations(parts) == {
        1: [("user", "Two and three?"), ("assistant", "Five!!")]
    }


def test_splitting_long_conversations_preserves_turns(spark, like_a_cluster):
    rng = random.Random(1)
    roles = rng.choices(["user", "assistant", None], k=3000)
    kinds = ["message"] * 8 + ["delta"] * 8 + ["edit", "regenerate", "delete"]
    events = [
        (
            n % 30,
            rng.randrange(40),
            rng.randrange(12),
            n % 7 // 6,
            kind,
            roles[n],
            str(n),
        )
        for n, kind in enumerate(rng.choices(kinds, k=3000))
    ]
    unsplit, split = (
        format_conversations(create_events_df(spark, events), turns_per_part=n)
        for n in (99, 2)
    )
    assert split.count() == 6 * unsplit.count()
    assert collect_conversations(split) == collect_conversations(unsplit)


def test_handles_edge_case_events_and_empty_input(spark):
    long_text = "</turn>\\ " * 100_000
    events = [
        (None, 1, 0, 0, "message", "user", "no conversation"),
        (1, None, None, None, "message", None, None),
        (1, 2, 0, 0, "delta", None, long_text),
        (1, 2, 0, 0, "message", "assistant", "tied "),
        (1, 3, 0, 0, None, None, "no kind"),
        (1, 4, 0, 0, "typing", None, "unknown kind"),
        (2, 1, 0, 0, "delta", None, "never opened"),
    ]
    parts = format_conversations(
        samples.with_clashing_columns(create_events_df(spark, events))
    )
    assert collect_conversations(parts) == {
        None: [("user", "no conversation")],
        1: [("", ""), ("assistant", "tied " + long_text)],
        2: [],
    }
    assert format_conversations(create_events_df(spark, [])).collect() == []
