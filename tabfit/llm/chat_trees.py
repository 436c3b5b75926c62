"""Format conversations as prefix trees, so that shared leading turns are trained on only once.

Sorting conversations by their turns puts them in the depth-first order of their tree. Each task can
therefore build trees from a stream, and range partitioning spreads a very common prefix, such as a
system prompt, across as many tasks as needed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.llm import chat_template
from tabfit.llm.arrays import to_list_array, lengths_to_offsets
from tabfit.llm.bpe import BytePairCodec
from tabfit.llm.steps import Batches, map_batches, apply_arrow_udf, sanitise_text
from tabfit.llm.storage import stored
from tabfit.operators.running import running_sums

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<start:int,end:int,parent:int,n_conversations:int,ancestors:array<struct<start:int,end:int>>>>,
    conversations array<struct<conv_id:long,part:long,last_node:int>>,
    continues struct<conv_id:long,part:long,n_tokens:long>
"""
CONVERSATION_SCHEMA = """
    conv_id long, part long, turns array<struct<role:string,text:string>>, loss_text string, formatted string
"""
TURNS_PER_PART = 1_024
# Sentinel parent indices for the first turn of a conversation and the first turn of a continuation part.
NO_PARENT, EARLIER_PART = -1, -2

Turn = tuple[str, str]


def build_trees(
    turns: DataFrame,
    codec: BytePairCodec,
    max_tokens: int = 16_384,
    max_conversations: int = 4_096,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row is one tree of conversations with the same first turn:

    - ``token_ids``: each node's tokens, once, in depth-first order and formatted with :mod:`chat_template`.
    - ``position_ids``: each token's position in the conversations that contain it.
    - ``loss_mask``: true for the text of assistant turns.
    - ``nodes``: each turn's token range ``[start, end)``, its ``parent`` (-1 for the root), the number of
      conversations that include it, and the token ranges of its ``ancestors``. A token attends to those
      ranges and, causally, to its own node.
    - ``conversations``: the last node of each conversation, or of this ``part`` of it.
    - ``continues``: null, unless the tree holds a continuation part of a long conversation. Every node then
      has more ancestors in other trees: all ``n_tokens`` tokens of parts 0 to ``part`` of ``conv_id``. The
      first node's parent is -2, which refers to the ``last_node`` of that ``part``.

    A new tree is started before ``max_tokens`` or ``max_conversations`` is exceeded, and repeats the
    shared turns; an oversized conversation gets its own tree and is not truncated. Conversations are split
    into parts of ``turns_per_part`` turns, so no task has to collect an unbounded conversation. Splitting
    does not affect token positions or ancestors. A continuation part always gets its own tree.

    A null role or text is treated as empty. Rows with a null turn sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null id form one conversation. Other columns are
    ignored, and empty input produces no trees.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn = struct(
        turn_number.alias("number"),
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
    )
    turns_df = turns.select(col("conv_id").cast("long"), turn.alias("turn"))
    parts = _assign_parts(turns_df, codec, turns_per_part).groupBy("conv_id", "part")
    conversations = parts.agg(
        sort_array(collect_list("turn")).alias("turns"), F.min("offset").alias("offset")
    )
    keyed = conversations.withColumn(
        "path", transform("turns", lambda x: xxhash64(x["role"], x["text"]))
    )
    sort_cols = ["part", "path", "conv_id"]
    # Materialise to free the first shuffle of the texts before the second is written.
    sorted_df = (
        stored(keyed)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("path")
    )
    build_fn = partial(
        _build_tree_batches,
        codec=codec,
        limits=(max_tokens, max_conversations),
        schema=_ddl_to_arrow_schema(TREE_SCHEMA),
    )
    return map_batches(sorted_df, build_fn, TREE_SCHEMA)


def decode_conversations(trees: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Reconstruct each conversation part from the tokens that its last turn attends to in its tree.

    ``formatted`` is the decoded text, ``turns`` holds the turns parsed from it, and ``loss_text`` is the
    unescaped text selected by the loss mask.
    """
    decode_fn = partial(
        _read, codec=codec, schema=_ddl_to_arrow_schema(CONVERSATION_SCHEMA)
    )
    return map_batches(
        trees.select("token_ids", "loss_mask", "nodes", "conversations"),
        decode_fn,
        CONVERSATION_SCHEMA,
    )


def _assign_parts(
    turns_df: DataFrame, codec: BytePairCodec, turns_per_part: int
) -> DataFrame:
    """Add each turn's ``part`` and ``offset``. A part's minimum offset is the number of tokens before it.

    Only conversations with multiple parts need their turns numbered and their tokens counted.
    """
    long_conv_ids = stored(
        turns_df.groupBy(col("conv_id").alias("long_id"))
        .count()
        .where(col("count") > turns_per_part)
    )
    single_part = turns_df.withColumns(
        dict.fromkeys(("part", "offset"), lit(0).cast("long"))
    )
    if long_conv_ids.isEmpty():
        return single_part
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    long_conv_turns = turns_df.join(long_conv_ids, is_long, "left_semi")
    n_tokens = apply_arrow_udf(
        long_conv_turns,
        partial(_count_tokens, codec=codec),
        "long",
        "turn.role",
        "turn.text",
    )
    long_conv_turns = long_conv_turns.withColumns(
        {"n": lit(1), "size": n_tokens, "copy": monotonically_increasing_id()}
    )
    numbered = running_sums(long_conv_turns, ["conv_id"], ["turn", "copy"], "n", "size")
    part_expr = f"(running_n - 1) DIV {turns_per_part} AS part"
    multi_part = numbered.selectExpr(
        "conv_id", "turn", part_expr, "running_size - size AS offset"
    )
    return single_part.join(long_conv_ids, is_long, "left_anti").union(multi_part)


def _count_tokens(roles: pa.Array, texts: pa.Array, codec: BytePairCodec) -> pa.Array:
    turns = list(zip(roles.to_pylist(), texts.to_pylist(), strict=True))
    encoded = _encode_turns(set(turns), codec) if turns else {}
    return pa.array([len(encoded[turn][0]) for turn in turns], pa.int64())


class _PrefixTree:
    """A prefix tree built from conversations in depth-first order, so only the latest path can be shared."""

    def __init__(self, continues: dict | None = None):
        self.continues = continues
        self.path: list[tuple[Turn, int]] = []
        self.nodes, self.conversations = [], []
        self.tokens = {"token_ids": [], "position_ids": [], "loss_mask": []}
        self.n_tokens = 0

    def shared_turns(self, turns: list[Turn]) -> int:
        matches = [
            turn == path_turn
            for turn, (path_turn, _) in zip(turns, self.path, strict=False)
        ]
        return [*matches, False].index(False)

    def add(
        self,
        conversation: dict,
        turns: list[Turn],
        encoded: dict[Turn, tuple[np.ndarray, np.ndarray]],
    ) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            self._add_node(*encoded[turn])
            self.path.append((turn, len(self.nodes) - 1))
        for _, node_idx in self.path:
            self.nodes[node_idx]["n_conversations"] += 1
        self.conversations.append({**conversation, "last_node": self.path[-1][1]})

    def row(self) -> dict:
        tokens = {name: np.concatenate(chunks) for name, chunks in self.tokens.items()}
        return {
            **tokens,
            "nodes": self.nodes,
            "conversations": self.conversations,
            "continues": self.continues,
        }

    def _add_node(self, ids: np.ndarray, mask: np.ndarray) -> None:
        root_parent, offset = (
            (EARLIER_PART, self.continues["n_tokens"])
            if self.continues
            else (NO_PARENT, 0)
        )
        parent = self.path[-1][1] if self.path else root_parent
        ancestors = _get_attention_ranges(self.nodes[parent]) if self.path else []
        first_position = offset + sum(span["end"] - span["start"] for span in ancestors)
        start, self.n_tokens = self.n_tokens, self.n_tokens + len(ids)
        self.nodes.append(
            {
                "start": start,
                "end": self.n_tokens,
                "parent": parent,
                "n_conversations": 0,
                "ancestors": ancestors,
            }
        )
        self.tokens["token_ids"].append(ids)
        self.tokens["position_ids"].append(
            np.arange(first_position, first_position + len(ids), dtype=np.int64)
        )
        self.tokens["loss_mask"].append(mask)


def _get_attention_ranges(node: dict) -> list[dict]:
    """Return the token ranges of a node and its ancestors, merging adjacent ranges."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_tree_batches(
    batches: Batches, codec: BytePairCodec, limits: tuple[int, int], schema: pa.Schema
) -> Batches:
    max_tokens, max_conversations = limits
    tree = _PrefixTree()
    for batch in filter(len, batches):
        conversations = batch.to_pylist()
        turn_lists = [
            [(turn["role"], turn["text"]) for turn in row.pop("turns")]
            for row in conversations
        ]
        encoded = _encode_turns({turn for turns in turn_lists for turn in turns}, codec)
        completed_trees = []
        for conversation, turns in zip(conversations, turn_lists, strict=True):
            offset = conversation.pop("offset")
            n_shared = 0 if offset or tree.continues else tree.shared_turns(turns)
            n_tokens = tree.n_tokens + sum(
                len(encoded[turn][0]) for turn in turns[n_shared:]
            )
            too_long = n_tokens > max(max_tokens, tree.n_tokens)
            if tree.nodes and (
                not n_shared or too_long or len(tree.conversations) >= max_conversations
            ):
                completed_trees.append(tree.row())
                tree = _PrefixTree()
            if offset:
                tree = _PrefixTree(
                    {
                        "conv_id": conversation["conv_id"],
                        "part": conversation["part"] - 1,
                        "n_tokens": offset,
                    }
                )
            tree.add(conversation, turns, encoded)
        yield pa.RecordBatch.from_pylist(completed_trees, schema)
    if tree.nodes:
        yield pa.RecordBatch.from_pylist([tree.row()], schema)


def _encode_turns(
    turns: set[Turn], codec: BytePairCodec
) -> dict[Turn, tuple[np.ndarray, np.ndarray]]:
    """Return each turn's token ids and loss mask.

    The header, body and footer are encoded separately, so no token crosses a mask boundary.
    """
    segments = codec.encode(
        pa.array(
            [segment for turn in turns for segment in chat_template.render_turn(*turn)]
        )
    )
    ids = segments.values.to_numpy()
    offsets = segments.offsets.to_numpy()
    segment_mask = [
        flag
        for role, _ in turns
        for flag in (False, role == chat_template.ASSISTANT, False)
    ]
    mask = np.repeat(segment_mask, np.diff(offsets))
    return {
        turn: (ids[start:end], mask[start:end])
        for turn, (start, end) in zip(turns, pairwise(offsets[::3]), strict=True)
    }


def _read(batches: Batches, codec: BytePairCodec, schema: pa.Schema) -> Batches:
    rows, n_chars = [], 0
    for batch in batches:
        for ids, mask, nodes, conversations in zip(*batch.columns, strict=True):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(zero_copy_only=False)
            nodes = nodes.as_py()
            for conversation in conversations.as_py():
                spans = _get_attention_ranges(nodes[conversation["last_node"]])
                token_idx = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                loss_idx = token_idx[mask[token_idx]]
                sequences = to_list_array(
                    ids[np.concatenate([token_idx, loss_idx])],
                    lengths_to_offsets([len(token_idx), len(loss_idx)]),
                )
                formatted, loss_text = (
                    data.decode() for data in codec.decode(sequences).to_pylist()
                )
                texts = {
                    "loss_text": chat_template.unescape(loss_text),
                    "formatted": formatted,
                }
                rows.append(
                    {
                        **conversation,
                        "turns": chat_template.parse_turns(formatted),
                        **texts,
                    }
                )
                n_chars += len(formatted)
                # Flush by size, since a small tree can expand to thousands of conversations.
                if n_chars > 2**20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
