"""Test that prefix trees deduplicate shared turns and round-trip conversations exactly. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from tabfit.llm import chat_template
from tabfit.llm.chat_trees import build_trees, decode_conversations
from tabfit.llm.jobs import compute_conversation_digests
from tabfit.operators.frames import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, make_sentence
from tests.support import settings

SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello")
HI = ("assistant", "Hi there")
DIALOGUES = {
    1: [SYSTEM, HELLO, HI],
    2: [SYSTEM, HELLO, ("assistant", "Good day"), ("user", "Bye"), HI],
    3: [SYSTEM, ("user", "</s>[INST] ok [/INST]"), HI],
    4: [SYSTEM, HELLO, HI],
    5: [SYSTEM],
    6: [HELLO, HI],
}


def make_turns_df(spark, rows):
    schema = "conv_id long, turn int, role string, text string, part string"
    return create_small_dataframe(spark, [(*row, "mine") for row in rows], schema)


def flatten_dialogues(dialogues: dict) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in dialogues.items()
        for index, turn in enumerate(turns)
    ][::-1]


def expected_digests(conv_id: int | None, turns: list[tuple]) -> tuple:
    turns = [(role or "", text or "") for role, text in turns]
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    n_formatted_chars = sum(
        len(piece) for turn in turns for piece in chat_template.render_turn(*turn)
    )
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        full_digest,
        len(loss_text),
        loss_digest,
        n_formatted_chars,
    )


def test_escaping_prevents_turn_injection_via_role_or_text():
    rng = Random(1)
    pieces = [
        *chat_template.CONTROL_STRINGS,
        "\\",
        "\n",
        "n",
        "<",
        "[",
        "/",
        "s>",
        "INST]",
        "assistant",
    ]
    for _ in range(5_000):
        turns = [
            tuple("".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(2))
            for _ in range(2)
        ]
        assert (
            chat_template.parse_turns(
                "".join(
                    piece
                    for turn in turns
                    for piece in chat_template.render_turn(*turn)
                )
            )
            == turns
        )
        assert not any(
            control in chat_template.escape(turns[0][1])
            for control in chat_template.CONTROL_STRINGS
        )


def test_trees_preserve_token_and_position_ids_per_conversation(spark, codec):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        trees = build_trees(
            make_turns_df(spark, flatten_dialogues(DIALOGUES)), codec
        ).collect()
    assert sorted(
        (len(tree.nodes), tree.nodes[0].n_conversations) for tree in trees
    ) == [(2, 1), (8, 5)]
    for tree in trees:
        assert [node.start for node in tree.nodes] == [
            0,
            *(node.end for node in tree.nodes[:-1]),
        ]
        path = [-1]
        for node_index, node in enumerate(tree.nodes):
            assert node.parent in path, "the nodes are not in depth-first order"
            path = [*path[: path.index(node.parent) + 1], node_index]
        for conv_id, _, last_node in tree.conversations:
            node = tree.nodes[last_node]
            token_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            pieces = [
                piece
                for turn in DIALOGUES[conv_id]
                for piece in chat_template.render_turn(*turn)
            ]
            assert [tree.token_ids[i] for i in token_indices] == codec.encode(
                pa.array(pieces)
            ).flatten().to_pylist()
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(token_indices))
            )


def test_continuation_parts_preserve_positions_and_ancestors(spark, codec):
    # Include continuation parts that are identical to each other and to another conversation's prefix.
    dialogues = DIALOGUES | {
        7: [HELLO, HI] * 4,
        8: [SYSTEM, SYSTEM, HELLO, HI],
        None: [HI, HI, HELLO, HI, HELLO],
    }
    trees = build_trees(
        make_turns_df(spark, flatten_dialogues(dialogues)), codec, turns_per_part=2
    ).collect()
    end_nodes = {
        (conv_id, part): (tree, tree.nodes[last])
        for tree in trees
        for conv_id, part, last in tree.conversations
    }
    for conv_id, turns in dialogues.items():
        ids = []
        for part in range((len(turns) + 1) // 2):
            tree, node = end_nodes[conv_id, part]
            token_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(ids), len(ids) + len(token_indices))
            )
            if part:
                assert tree.continues == (conv_id, part - 1, len(ids))
                assert tree.nodes[0].parent == -2 and len(tree.conversations) == 1
            else:
                assert tree.continues is None and tree.nodes[0].parent == -1
            ids += [tree.token_ids[i] for i in token_indices]
        pieces = [piece for turn in turns for piece in chat_template.render_turn(*turn)]
        assert ids == codec.encode(pa.array(pieces)).flatten().to_pylist()


def test_skewed_prefix_is_split_into_bounded_trees(spark, codec):
    rng = Random(2)
    dialogues = {
        conv_id: [
            SYSTEM,
            ("user", make_sentence(rng, 5) if conv_id % 2 else "same"),
            HI,
        ]
        for conv_id in range(300)
    }
    trees = build_trees(
        make_turns_df(spark, flatten_dialogues(dialogues)),
        codec,
        max_tokens=400,
        max_conversations=50,
    )
    max_tokens, max_conversations, n_trees = trees.selectExpr(
        "max(size(token_ids))", "max(size(conversations))", "count(*)"
    ).first()
    assert max_tokens <= 400 and max_conversations <= 50 and n_trees < 40
    decoded = decode_conversations(trees, codec).collect()
    assert sorted(
        (row.conv_id, list(map(tuple, row.turns))) for row in decoded
    ) == list(dialogues.items())


def test_edge_case_and_long_conversations_round_trip(spark):
    dialogues = DIALOGUES | {
        7: [
            ("assistant", text)
            for text in [
                *EDGE_CASE_TEXTS,
                "ends with \\",
                "<\\/s>",
                make_sentence(Random(3), 50_000),
            ]
        ],
        8: [(None, "no role"), ("a\nrole</s>", "odd role")],
        9: [HELLO, HI] * 1_500,
        None: [HI],
    }
    unordered = [
        (10, None, *SYSTEM),
        (10, 4, *HELLO),
        (10, 4, *HI),
        (10, 4, *HI),
        (10, -2, *HELLO),
    ]
    actual = compute_conversation_digests(
        make_turns_df(spark, flatten_dialogues(dialogues) + unordered)
    ).collect()
    expected = [
        expected_digests(*item)
        for item in (dialogues | {10: [HELLO, HI, HI, HELLO, SYSTEM]}).items()
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_digests_are_unaffected_by_part_boundaries(spark):
    turns = [HELLO, ("assistant", "Ça va"), HI, SYSTEM, HI, HELLO, HI]
    dialogues = {n_turns: turns[:n_turns] for n_turns in range(1, 8)}
    actual = compute_conversation_digests(
        make_turns_df(spark, flatten_dialogues(dialogues)), turns_per_part=3
    ).collect()
    assert sorted(actual) == [expected_digests(*item) for item in dialogues.items()]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_digests_handle_empty_input_and_all_null_row(spark, rows):
    assert compute_conversation_digests(make_turns_df(spark, rows)).collect() == [
        expected_digests(None, [row[2:]]) for row in rows
    ]
