"""Pack conversations into prefix trees so that a model processes shared turns only once.

Each tree is one training sequence whose nodes are turns in depth-first order. A token's position id
is its index in its own conversation, and a node `attends` to the token intervals of its ancestors
and, causally, to itself. A model that uses both produces exactly the same output for each
conversation as it would for that conversation alone.

Conversations are sorted by their turn hashes, so that those with long common prefixes are adjacent,
and then split into groups of bounded size. This avoids skew: a system prompt shared by most
conversations produces many trees across many tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salestrata.llm.chat_template import ChatTemplate
from salestrata.llm.support import jobs
from salestrata.llm.support.texts import Texts, iter_chunks
from salestrata.llm.support.tokenizer import Encoder, worker_encoder
from salestrata.operators.ordering import row_number, scan_in_order

_INTERVAL = {"start": pa.int32(), "end": pa.int32()}
_NODE = {
    **_INTERVAL,
    "parent": pa.int32(),
    "n_conversations": pa.int32(),
    "attends": pa.list_(pa.struct(_INTERVAL)),
}
TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "n_tokens": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
_SIZE_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TreeLimits:
    """Per-tree size limits. A conversation that would exceed either one starts a new tree."""

    max_tokens: int = 16_384
    max_conversations: int = 256


@dataclass(frozen=True, order=True)
class _Turn:
    role: str
    text: str
    token_ids: np.ndarray = field(compare=False)
    trained: slice = field(compare=False)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    limits: TreeLimits = TreeLimits(),
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into prefix trees with `TREE_SCHEMA`.

    The loss mask covers the trained role's text. A node's `n_conversations` is its loss weight, so
    a shared turn counts once per conversation. `tree_id` is the tree's first `conv_id`.

    Conversations are never truncated: one that exceeds `max_tokens` gets its own tree. A null role
    or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text,
    and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation.
    The tokenizer must be lossless, and its special token strings are encoded as ordinary text.
    """
    turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        col("role").cast("string"),
        col("text").cast("string"),
    ).fillna("", ["role", "text"])
    groups_df = _assign_groups(turns, limits.max_conversations).withColumnRenamed(
        "conv_id", "member"
    )
    grouped_df = turns.join(
        groups_df, col("conv_id").eqNullSafe(col("member"))
    ).repartition("group")
    sorted_df = grouped_df.sortWithinPartitions("group", *turns.columns)
    build_trees = partial(
        _build_trees, tokenizer_path=tokenizer_path, template=template, limits=limits
    )
    return jobs.map_batches(sorted_df, build_trees, from_arrow_schema(TREE_SCHEMA))


def read_conversations(
    trees_df: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation's model input from the tokens its last node attends to.

    The result has `CONVERSATION_SCHEMA`; `loss_text` is all text under the loss mask, unescaped.
    """

    def decode_batches(batches: jobs.Batches) -> jobs.Batches:
        encoder = worker_encoder(tokenizer_path, special_as_text=True)
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        rows = (
            row for tree in trees for row in _conversations(tree, encoder, template)
        )
        return _to_record_batches(rows, CONVERSATION_SCHEMA, "formatted")

    schema = from_arrow_schema(CONVERSATION_SCHEMA)
    return jobs.map_batches(trees_df.drop("position_ids"), decode_batches, schema)


@jobs.stored_result
def _assign_groups(turns: DataFrame, group_size: int) -> DataFrame:
    """Assign each `conv_id` a `group`, shared only by conversations with the same first turn."""
    hashed_turn = struct(
        "unnumbered", "turn", F.hex(xxhash64("role", "text")).alias("hash")
    )
    hashes_df = turns.groupBy("conv_id").agg(
        sort_array(collect_list(hashed_turn))["hash"].alias("all")
    )
    paths_df = hashes_df.select(
        "conv_id", get("all", 0).alias("root"), array_join("all", " ").alias("path")
    )
    numbered_df = scan_in_order(
        jobs.store(paths_df), ["root"], ["path", "conv_id"], number=row_number()
    )
    group_index = call_function("div", col("number") - 1, lit(group_size))
    return numbered_df.select("conv_id", xxhash64("root", group_index).alias("group"))


class _Tree:
    """A prefix tree, built depth first by adding conversations in sorted order."""

    def __init__(self):
        self.size = 0
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._path: list[int] = []
        self._conversations: list[dict] = []

    def takes(self, turns: list[_Turn], max_tokens: int) -> bool:
        prefix_length = self._shared_turns(turns)
        added_tokens = sum(len(turn.token_ids) for turn in turns[prefix_length:])
        return (
            not self.size
            or prefix_length > 0
            and self.size + added_tokens <= max(max_tokens, self.size)
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self._path[self._shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            self._extend_path(turn)
        for node_index in self._path:
            self._nodes[node_index]["n_conversations"] += 1
        self._conversations.append({"conv_id": conv_id, "last_node": self._path[-1]})

    def as_row(self) -> dict:
        position_ids = np.empty(self.size, np.int32)
        loss_mask = np.zeros(self.size, bool)
        for node, turn in zip(self._nodes, self._turns):
            context_length = sum(
                interval["end"] - interval["start"] for interval in node["attends"]
            )
            token_span = slice(node["start"], node["end"])
            position_ids[token_span] = np.arange(
                context_length - len(turn.token_ids), context_length
            )
            loss_mask[token_span][turn.trained] = True
        return {
            "tree_id": self._conversations[0]["conv_id"],
            "token_ids": np.concatenate(
                [turn.token_ids for turn in self._turns], dtype=np.int32
            ),
            "position_ids": position_ids,
            "loss_mask": loss_mask,
            "nodes": self._nodes,
            "conversations": self._conversations,
        }

    def _shared_turns(self, turns: list[_Turn]) -> int:
        matches = (
            self._turns[node_index] == turn
            for node_index, turn in zip(self._path, turns)
        )
        return sum(takewhile(bool, matches))

    def _extend_path(self, turn: _Turn) -> None:
        parent = self._path[-1] if self._path else None
        interval = {"start": self.size, "end": self.size + len(turn.token_ids)}
        attends = [] if parent is None else list(self._nodes[parent]["attends"])
        is_adjacent = attends and attends[-1]["end"] == interval["start"]
        attends.append(
            {**attends.pop(), "end": interval["end"]} if is_adjacent else interval
        )
        self._path.append(len(self._nodes))
        self._nodes.append(
            {**interval, "parent": parent, "n_conversations": 0, "attends": attends}
        )
        self._turns.append(turn)
        self.size = interval["end"]


def _build_trees(
    batches: jobs.Batches,
    tokenizer_path: str,
    template: ChatTemplate,
    limits: TreeLimits,
) -> jobs.Batches:
    encoder = worker_encoder(tokenizer_path, special_as_text=True)
    rows = (
        row
        for chunk in iter_chunks(batches)
        for row in _encode_turns(chunk, encoder, template)
    )
    trees = (
        tree.as_row()
        for _, group in groupby(rows, itemgetter(0))
        for tree in _build_group_trees(group, limits.max_tokens)
    )
    return _to_record_batches(trees, TREE_SCHEMA, "token_ids")


def _encode_turns(
    chunk: pa.RecordBatch, encoder: Encoder, template: ChatTemplate
) -> Iterator[tuple[int, int | None, _Turn]]:
    """Tokenize markers and text separately so that no token crosses a loss mask boundary."""
    rows = list(
        zip(*(chunk[name].to_pylist() for name in ("group", "conv_id", "role", "text")))
    )
    parts = [part for *_, role, text in rows for part in template.render(role, text)]
    token_ids, offsets = encoder.encode(Texts.of(pa.array(parts)))
    for i, (group, conv_id, role, text) in enumerate(rows):
        start, text_start, text_end, end = offsets[3 * i : 3 * i + 4].tolist()
        is_trained = role == template.trained_role
        loss_span = (
            slice(text_start - start, text_end - start) if is_trained else slice(0)
        )
        yield group, conv_id, _Turn(role, text, token_ids[start:end], loss_span)


def _build_group_trees(
    rows: Iterable[tuple[int, int | None, _Turn]], max_tokens: int
) -> Iterator[_Tree]:
    conversations = [
        (conv_id, [row[2] for row in conv_rows])
        for conv_id, conv_rows in groupby(rows, itemgetter(1))
    ]
    tree = _Tree()
    for conv_id, turns in sorted(conversations, key=itemgetter(1)):
        if not tree.takes(turns, max_tokens):
            yield tree
            tree = _Tree()
        tree.add(conv_id, turns)
    yield tree


def _conversations(
    tree: pa.StructScalar, encoder: Encoder, template: ChatTemplate
) -> Iterator[dict]:
    token_ids, loss_mask = (
        np.asarray(tree[name].values) for name in ("token_ids", "loss_mask")
    )
    for conversation in tree["conversations"].as_py():
        attends = tree["nodes"][conversation["last_node"]]["attends"].as_py()
        indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in attends]
        )
        formatted = encoder.decode(token_ids[indices])
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "n_tokens": len(indices),
            "formatted": formatted,
            "turns": template.parse(formatted),
            "loss_text": template.unescape(
                encoder.decode(token_ids[indices[loss_mask[indices]]])
            ),
        }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, size_column: str
) -> jobs.Batches:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[size_column])
        if size >= _SIZE_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
