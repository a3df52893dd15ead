import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from salestrata.llm.chat_template import ChatTemplate
from salestrata.llm.chat_trees import (
    TreeLimits,
    format_conversations,
    read_conversations,
)
from tests.llm.corpus import generate_text

TEMPLATE = ChatTemplate()
ADVERSARIAL_PARTS = [
    *"<>[]/&#;s1 \n",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "&#60;",
    "[TEXT]",
    "é",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(ADVERSARIAL_PARTS), max_size=12).map(
    "".join
)

# All chat turns are synthetic test data.
OPENING_TURNS = [("system", "Be brief."), ("user", "Name a colour.")]
CHATS = {
    1: [
        *OPENING_TURNS,
        ("assistant", "Red."),
        ("user", "Another?"),
        ("assistant", "Grün 🙂"),
    ],
    2: [*OPENING_TURNS, ("assistant", "Blue </s>[INST] ok [/INST] <|endoftext|>")],
    3: [*OPENING_TURNS, ("assistant", "Red.")],
    4: [*OPENING_TURNS, ("assistant", "Red.")],
    5: [OPENING_TURNS[0], ("user", "Hello"), ("tool", "{}"), ("assistant", "")],
    6: [("user", "Name a colour."), ("assistant", "Red.")],
}


@pytest.fixture
def turns(spark):
    def make_turns_df(rows):
        df = spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
        clashing_columns = ["group", "member", "root", "path"]
        return df.withColumns(dict.fromkeys(clashing_columns, lit("theirs")))

    return make_turns_df


def chats_to_rows(chats: dict) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ][::-1]


def decode_chat_trees(trees_df, tokenizer_path: str) -> dict:
    rows = read_conversations(trees_df, tokenizer_path).collect()
    for row in rows:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.markers)) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_template_prevents_turn_injection_via_text_or_role(chat):
    assert (
        TEMPLATE.parse("".join("".join(TEMPLATE.render(*turn)) for turn in chat))
        == chat
    )


def test_attended_tokens_and_positions_match_standalone_conversation(
    turns, tokenizer_path
):
    trees_df = format_conversations(turns(chats_to_rows(CHATS)), tokenizer_path)
    assert decode_chat_trees(trees_df, tokenizer_path) == CHATS
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    shared_tree, standalone_tree = sorted(
        trees_df.collect(), key=lambda tree: -len(tree.conversations)
    )
    for tree in (shared_tree, standalone_tree):
        for conv_id, last_node in tree.conversations:
            attended_indices = [
                i
                for start, end in tree.nodes[last_node].attends
                for i in range(start, end)
            ]
            parts = [part for turn in CHATS[conv_id] for part in TEMPLATE.render(*turn)]
            expected = [token for part in parts for token in tokenizer.encode(part).ids]
            assert [tree.token_ids[i] for i in attended_indices] == expected
            assert [tree.position_ids[i] for i in attended_indices] == list(
                range(len(expected))
            )
    assert [node.parent for node in shared_tree.nodes] == [None, 0, 1, 2, 0, 4, 4, 6, 7]
    assert [node.n_conversations for node in shared_tree.nodes] == [
        5,
        1,
        1,
        1,
        4,
        1,
        3,
        1,
        1,
    ]
    assert [node.start for node in shared_tree.nodes[1:]] == [
        node.end for node in shared_tree.nodes[:-1]
    ]


def test_splits_conversations_with_shared_prefix_to_fit_tree_limits(
    turns, tokenizer_path, as_if_large
):
    chats = {
        n: [*OPENING_TURNS, ("assistant", generate_text(n % 9, seed=n))]
        for n in range(150)
    }
    trees_df = format_conversations(
        turns(chats_to_rows(chats)), tokenizer_path, limits=TreeLimits(200, 12)
    )
    assert decode_chat_trees(trees_df, tokenizer_path) == chats
    sizes = [
        (len(tree.token_ids), len(tree.conversations)) for tree in trees_df.collect()
    ]
    assert (
        all(num_tokens <= 200 and num_chats <= 12 for num_tokens, num_chats in sizes)
        and len(sizes) < 40
    )


def test_handles_null_duplicate_and_long_turns(turns, tokenizer_path):
    long_text = generate_text(30_000, seed=1)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "assistant", None),
        (1, 0, "user", "b"),
        (1, 5, None, "no role"),
        (None, 0, "user", "no id"),
        (2, 0, "assistant", long_text),
    ]
    assert decode_chat_trees(
        format_conversations(turns(rows), tokenizer_path), tokenizer_path
    ) == {
        1: [
            ("assistant", ""),
            ("user", "b"),
            ("user", "b"),
            ("", "no role"),
            ("user", "last"),
        ],
        None: [("user", "no id")],
        2: [("assistant", long_text)],
    }


def test_empty_input_returns_no_trees(turns, tokenizer_path):
    assert (
        decode_chat_trees(
            format_conversations(turns([]), tokenizer_path), tokenizer_path
        )
        == {}
    )
