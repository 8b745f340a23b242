"""Tests for chat templates and chat trees. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.chat_template import ChatTemplate, TurnCodec, load_ranks
from shelfcast.llm.chat_trees import format_chat_trees, decode_conversations
from shelfcast.llm.tables import SCHEMAS
from tests.llm.support import make_documents_df, random_text

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = (*TEMPLATE.markers, *TEMPLATE.reserved)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\[<\n/", "s>", "ROLE]", "é"])
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return TurnCodec(load_ranks(), TEMPLATE)


def make_turns_df(spark, chats):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    return make_documents_df(spark, rows, SCHEMAS["conversations"])


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_control_tokens_are_escaped_and_round_trip(codec, turns):
    formatted = codec.decode(
        [token for turn in turns for token in codec.encode(turn)[0]]
    )
    assert [formatted.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [
        0
    ] * 4
    assert TEMPLATE.parse(formatted) == turns


def test_template_rejects_forgeable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(end_turn="##")


def test_deduplicates_shared_prefixes_and_isolates_attention_per_conversation(
    spark, codec
):
    system = ("system", "Be brief.")
    hello = ("user", "Hello")
    bye = ("user", "Bye")
    chats = {
        1: [system, hello, ("assistant", "Hi")],
        2: [system, hello, ("assistant", "Good day"), bye],
        3: [system, bye, ("assistant", "Hi")],
        4: [system, hello],
        5: [system, hello],
        6: [("user", "Be brief.")],
    }
    trees = format_chat_trees(make_turns_df(spark, chats)).collect()
    prefixes = {
        tuple(turns[: i + 1]) for turns in chats.values() for i in range(len(turns))
    }
    assert sorted(len(tree.conversations) for tree in trees) == [1, 5]
    assert sum(len(tree.nodes) for tree in trees) == len(prefixes)
    for tree in trees:
        token_paths = {-1: []}
        for i, node in enumerate(tree.nodes):
            assert i == 0 or tree.nodes[node.parent].start in token_paths[i - 1]
            assert [t for span in node.ancestors for t in range(*span)] == token_paths[
                node.parent
            ]
            token_paths[i] = token_paths[node.parent] + list(
                range(node.start, node.end)
            )
        for conv_id, node in tree.conversations:
            expected = [
                pair for turn in chats[conv_id] for pair in zip(*codec.encode(turn))
            ]
            assert [
                (tree.tokens[t], tree.loss_mask[t]) for t in token_paths[node]
            ] == expected
            assert [tree.position_ids[t] for t in token_paths[node]] == list(
                range(len(expected))
            )


def test_splits_oversized_trees_while_preserving_prefix_sharing(spark):
    rng = random.Random(12)
    system = ("system", random_text(rng, 20))
    question = ("user", random_text(rng, 5))
    chats = {i: [system, ("user", random_text(rng, 5))] for i in range(200)}
    chats |= {
        i: [system, question, ("assistant", random_text(rng, 5))]
        for i in range(200, 400)
    }
    chats |= {i: [system, question] for i in range(400, 800)}
    trees_df = format_chat_trees(make_turns_df(spark, chats), max_tokens=400)
    trees = trees_df.collect()
    assert max(len(tree.tokens) for tree in trees) <= 400
    assert max(len(tree.conversations) for tree in trees) < 100
    assert len(trees) < len(chats) / 8
    decoded = decode_conversations(trees_df).collect()
    assert {
        row.conv_id: [tuple(turn) for turn in row.turns] for row in decoded
    } == chats


def test_round_trip_handles_nulls_duplicates_and_long_text(spark):
    long_text = "x" * 300_000 + " " * 300_000 + "😀 \\ </s>" * 5000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "again"),
        (1, 1, "assistant", "again"),
        (1, 2, None, None),
        (None, 0, "assistant", long_text),
    ]
    trees_df = format_chat_trees(
        make_documents_df(spark, rows, SCHEMAS["conversations"])
    )
    decoded = {row.conv_id: row for row in decode_conversations(trees_df).collect()}
    assert [turn.text for turn in decoded[1].turns] == [
        "a",
        "b",
        "again",
        "again",
        "",
        "last",
    ]
    assert (decoded[1].turns[4].role, decoded[1].loss_text) == ("", "againagain")
    assert decoded[None].loss_text == decoded[None].turns[0].text == long_text
