"""Structural and round-trip tests for chat prefix trees. All conversations are synthetic."""

import hashlib
import random
import re

import pytest

from panelkit.llm.chat_template import ChatTemplate
from panelkit.llm.chat_trees import (
    conversation_digests,
    format_conversations,
    decode_conversations,
)
from tests.support import rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ChatTemplate().controls


def conversations_to_rows(conversations):
    return [
        (conv_id, turn_idx, *turn)
        for conv_id, turns in conversations.items()
        for turn_idx, turn in enumerate(turns)
    ]


def test_shared_turns_are_emitted_once_with_positions_and_ancestors(table, tokenizer):
    prefix = [("system", "Be brief."), ("user", "A colour?")]
    answers = {1: "Red", 2: "Dark blue", 3: "Red"}
    chats = {n: [*prefix, ("assistant", text)] for n, text in answers.items()} | {
        4: prefix[:1]
    }
    (tree,) = format_conversations(
        table(TURN_SCHEMA, *conversations_to_rows(chats)), tokenizer
    ).collect()
    system, user, first, second = tree.nodes

    assert tokenizer.decode(tree.token_ids[: user.end]) == (
        "[ROLE]system[/ROLE]Be brief.</s>[ROLE]user[/ROLE]A colour?</s>"
    )
    assert system.ancestors == [] and first.ancestors == second.ancestors == [
        (0, user.end)
    ]
    branch_positions = range(user.end, user.end + second.end - second.start)
    assert tree.position_ids == [*range(first.end), *branch_positions]
    loss_tokens = [
        token for token, in_loss in zip(tree.token_ids, tree.loss_mask) if in_loss
    ]
    assert tokenizer.decode(loss_tokens) in ("RedDark blue", "Dark blueRed")
    end_node = dict(tree.conversations)
    assert (
        end_node[4] == 0
        and end_node[1] == end_node[3]
        and {end_node[1], end_node[2]} == {2, 3}
    )


def test_positions_and_attention_match_naive_trie(table, tokenizer):
    rng = random.Random(11)
    roles = ["user", "assistant"] * 3
    texts = ["yes", "no, not at all", "perhaps so"]
    chats = {
        n: [(role, rng.choice(texts)) for role in roles[: 1 + n % 5]] for n in range(80)
    }
    turns_df = table(TURN_SCHEMA, *conversations_to_rows(chats))
    for tree in format_conversations(turns_df, tokenizer).collect():
        trie, path_by_conv_id = {}, {}
        for conv_id, _ in tree.conversations:
            turns = [f"[ROLE]{role}[/ROLE]{text}</s>" for role, text in chats[conv_id]]
            trie |= {"".join(turns[: n + 1]): turn for n, turn in enumerate(turns)}
            path_by_conv_id[conv_id] = "".join(turns)
        paths = []
        for start, end, ancestors in tree.nodes:
            attended = [i for span in [*ancestors, (start, end)] for i in range(*span)]
            paths.append(tokenizer.decode([tree.token_ids[i] for i in attended]))
            assert [tree.position_ids[i] for i in attended] == list(
                range(len(attended))
            )
            assert tokenizer.decode(tree.token_ids[start:end]) == trie[paths[-1]]
        assert sorted(paths) == sorted(trie)
        parents = [path.removesuffix(trie[path]) for path in paths]
        assert all(
            previous.startswith(parent) for previous, parent in zip(paths, parents[1:])
        )
        assert sum(end - start for start, end, _ in tree.nodes) == len(tree.token_ids)
        assert {
            conv_id: paths[node] for conv_id, node in tree.conversations
        } == path_by_conv_id


def test_conversations_round_trip_with_arbitrary_text(table, tokenizer):
    rng = random.Random(12)
    parts = [
        *CONTROL_TOKENS,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "\n",
        " ",
        "é😀",
        "$1",
        "hello",
    ]
    texts = ["".join(rng.choices(parts, k=n % 6)) for n in range(40)]
    roles = ["user", "assistant", "tool[/ROLE]\n"]
    chats = {
        n: [("system", "hot")] * (n % 2)
        + [
            (rng.choice(roles), rng.choice(texts[: 2 + 20 * t]))
            for t in range(1 + n % 4)
        ]
        for n in range(150)
    }
    chats |= {None: [("user", "no id")], 200: [("assistant", "long </s> " * 20_000)]}
    edge_cases = [
        (300, None, "user", "last"),
        (300, 1, None, None),
        *[(300, 2, "assistant", "x")] * 2,
    ]
    turns_df = table(
        TURN_SCHEMA, *conversations_to_rows(chats)[::-1], *edge_cases
    ).selectExpr("*", "1 AS turns", "2 AS n_bytes")
    chats[300] = [("", ""), ("assistant", "x"), ("assistant", "x"), ("user", "last")]

    trees = format_conversations(turns_df, tokenizer, tree_tokens=300)
    assert (
        max(len(t.token_ids) for t in trees.collect() if len(t.conversations) > 1)
        <= 300
    )
    decoded = decode_conversations(trees, tokenizer).collect()
    assert len(decoded) == len(chats)
    for conv_id, formatted, turns, loss_text in decoded:
        assert turns == chats[conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert [formatted.count(token) for token in CONTROL_TOKENS] == [
            len(turns)
        ] * 3 + [0] * 4


def test_conversations_are_grouped_into_trees_by_first_turn(table, tokenizer):
    chats = {
        n: [("user", f"question {n % 20}"), ("assistant", "same")] for n in range(25)
    }
    chats[None] = chats[19]
    tied_turns = [
        (30, 0, "user", text) for text in ("question 18", "question 9", "question 99")
    ]
    trees = format_conversations(
        table(TURN_SCHEMA, *conversations_to_rows(chats), *tied_turns), tokenizer
    )
    groups = [{c.conv_id for c in tree.conversations} for tree in trees.collect()]
    expected = [{n, n + 20} if n < 5 else {n} for n in range(18)] + [
        {18, 30},
        {19, None},
    ]
    assert len(groups) == len(expected) and all(ids in groups for ids in expected)
    plan = trees._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[key#\d+, turn#\w+, role#\d+, text#", plan)


def test_digests_for_single_turn_and_empty_input(table, tokenizer):
    def compute_digests(*turns):
        trees = format_conversations(table(TURN_SCHEMA, *turns), tokenizer)
        return rows(conversation_digests(decode_conversations(trees, tokenizer)))

    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in ("assistant\n😀\n", "😀")
    )
    assert compute_digests((1, 0, "assistant", "😀")) == [
        (1, 1, transcript_hash, 1, loss_hash, 27)
    ]
    assert compute_digests() == []


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="cannot be told apart"):
        ChatTemplate(turn_end="###")
