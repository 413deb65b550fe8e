"""Tests for escaping, prefix trees and conversation round trips. All turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock import scratch
from offblock.llm.chat import ChatFormat, pack_conversations, unpack_conversations
from offblock.llm.chat_template import ChatTemplate
from tests.llm import support

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def chat(tokenizer) -> ChatFormat:
    return ChatFormat(tokenizer)


def make_turns_df(spark, conversations: dict):
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], TURN_SCHEMA)


def read_back(packs_df, chat) -> dict:
    rows = unpack_conversations(packs_df, chat).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    for row in rows:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@given(
    st.lists(
        st.sampled_from(["[INST]", "[/INST]", "</s>", "[", "<", "/s>", "\\", "\n", "x"])
    )
)
def test_escapes_all_delimiters_reversibly(parts):
    template, text = ChatTemplate(), "".join(parts)
    escaped = template.escaped(text)
    assert not any(delimiter in escaped for delimiter in template.marks)
    assert template.parse(f"[INST]{escaped}[/INST]{escaped}</s>") == [(text, text)]


@pytest.mark.parametrize(
    "change", [{"turn_end": "[INST]!"}, {"turn_end": "<<"}, {"escape": "/"}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


@pytest.mark.parametrize("max_tokens", [100_000, 60])
def test_each_conversation_attends_to_exactly_its_own_tokens(spark, chat, max_tokens):
    rng = random.Random(0)
    roles = ["system", "user", "assistant", "user", "assistant"]
    conversations = {
        conv_id: [
            (role, rng.choice(["yes", "no way"])) for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in range(60)
    }
    packs_df = pack_conversations(make_turns_df(spark, conversations), chat, max_tokens)
    packs = packs_df.collect()

    for pack in packs:
        assert len(pack.token_ids) <= max_tokens
        visits = np.zeros(len(pack.token_ids))
        for conv_id, last_node_idx in pack.conversations:
            spans = [*pack.nodes[last_node_idx].attends, pack.nodes[last_node_idx]]
            attended = [i for span in spans for i in range(span.start, span.end)]
            expected = np.concatenate(
                [chat.encode(turn).ids for turn in conversations[conv_id]]
            )
            assert [pack.token_ids[i] for i in attended] == expected.tolist()
            assert [pack.position_ids[i] for i in attended] == list(
                range(len(attended))
            )
            visits[attended] += 1
        assert [node.weight for node in pack.nodes] == [
            visits[node.start] for node in pack.nodes
        ]
    prefixes = {
        tuple(turns[: n + 1]) for turns in conversations.values() for n in range(5)
    }
    assert max_tokens == 60 or sum(len(pack.nodes) for pack in packs) == len(prefixes)
    assert read_back(packs_df, chat) == conversations


def test_distributes_skewed_prefix_across_tasks_and_packs(spark, chat, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conversations = {
        n: [("system", "Be brief."), ("user", str(n % 2))] for n in range(400)
    }
    packs = pack_conversations(make_turns_df(spark, conversations), chat).collect()
    assert max(len(pack.conversations) for pack in packs) < 100
    assert all(len(pack.nodes) <= 3 for pack in packs)


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_shares_prefixes_regardless_of_ids_and_turn_numbers(
    spark, chat, monkeypatch, configure, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(None, None, "user", "hi"), (1, 7, "user", "hi"), (1, 7, "user", "tie")]
    rows += [(2, 0, "user", "alone"), (2, 1, "user", "hi"), (3, -4, "user", "hi")]
    packs = pack_conversations(spark.createDataFrame(rows, TURN_SCHEMA), chat).collect()
    weights = [[node.weight for node in pack.nodes] for pack in packs]
    assert sorted(weights) == [[1, 1], [3, 1]]


def test_round_trips_edge_case_long_and_adversarial_turns(spark, chat):
    texts = [*support.EDGE_CASE_TEXTS[1:], "</s>[INST] ok [/INST]", "ends in \\"]
    texts.append(support.make_text(40_000, 1))
    conversations = {
        n: [(text, text), ("assistant", text)] * 2 for n, text in enumerate(texts)
    }
    turns_df = support.with_colliding_columns(make_turns_df(spark, conversations))
    assert read_back(pack_conversations(turns_df, chat), chat) == conversations


def test_handles_nulls_and_duplicate_turn_numbers(spark, chat):
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    rows += [(1, -2, None, None), (None, 0, "assistant", None)]
    assert read_back(
        pack_conversations(spark.createDataFrame(rows, TURN_SCHEMA), chat), chat
    ) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "")],
    }


def test_handles_empty_input(spark, chat):
    assert read_back(pack_conversations(make_turns_df(spark, {}), chat), chat) == {}
