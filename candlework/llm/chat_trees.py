"""Pack conversations into prefix trees for training, so that shared leading turns are processed only once.

Sorting conversations by their turns puts them in depth-first order, so a task can stream its rows and build one
tree at a time. A hot prefix, such as a common system prompt, is salted to spread its branches across several
tasks; each resulting tree then repeats that prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlework.llm.batches import WorkerCache, find_run_boundaries
from candlework.llm.chat_template import ChatTokenizer, parse_turns, unescape
from candlework.llm.corpus import broadcast_if_small, sanitize_text
from candlework.scratch import materialize, materialized
from candlework.session import get_target_parallelism

MAX_TREE_TOKENS = 32_768
MAX_TREE_CONVERSATIONS = 64
_BATCH_ROWS = 64
_INT_LIST_TYPE = pa.list_(pa.int32())
_INTERVAL_FIELDS = [("start", pa.int32()), ("stop", pa.int32())]
_NODE_TYPE = pa.struct(
    [
        *_INTERVAL_FIELDS,
        ("parent", pa.int32()),
        ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
    ]
)
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": _INT_LIST_TYPE,
        "position_ids": _INT_LIST_TYPE,
        "loss_weights": _INT_LIST_TYPE,
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct([("conv_id", pa.int64()), ("last_node", pa.int32())])
        ),
    }
)
_TURN_LIST_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "formatted": pa.string(),
        "turns": _TURN_LIST_TYPE,
        "loss_text": pa.string(),
    }
)


def build_prefix_trees(
    conversations_df: DataFrame,
    ranks_path: str,
    tree_tokens: int = MAX_TREE_TOKENS,
    tree_conversations: int = MAX_TREE_CONVERSATIONS,
    learn_end: bool = False,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree of conversations.

    - ``token_ids`` holds each node's turn once, depth first, formatted by :mod:`candlework.llm.chat_template`.
    - ``position_ids`` holds each token's position within its own conversation.
    - ``loss_weights`` is the number of conversations sharing the token for assistant text, and zero elsewhere.
    - ``nodes`` holds each turn's token range, ``start`` to ``stop``, and its ``parent``. A token attends to the
      intervals in its node's ``ancestors``, and causally within its own node.
    - ``conversations`` holds each conversation's ``last_node``. The minimum ``conv_id`` is the ``tree_id``.

    Trees are capped at ``tree_tokens`` and ``tree_conversations``. A conversation over the token limit gets its own
    tree and is never truncated. Null roles and texts are treated as empty. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows become repeated turns. Rows with a null id are dropped and extra
    columns are ignored. Empty input produces no trees.
    """
    tokenizer = _tokenizer(conversations_df, ranks_path)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree()
        for row in _iter_rows(batches):
            turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
            shared_nodes = tree.shared_path(turns) if row["group"] == tree.group else []
            new_nodes = [
                _Node(turn, *tokenizer.get().encode_turn(*turn, learn_end))
                for turn in turns[len(shared_nodes) :]
            ]
            path, n_tokens = shared_nodes + new_nodes, tree.n_tokens + sum(
                len(node.ids) for node in new_nodes
            )
            if (
                not shared_nodes
                or n_tokens > tree_tokens
                or len(tree.conversations) == tree_conversations
            ):
                yield from tree.rows()
                tree, path = _PrefixTree(row["group"]), [
                    _Node(node.turn, node.ids, node.is_learned) for node in path
                ]
            tree.add(row["conv_id"], path)
        yield from tree.rows()

    turns_df = conversations_df.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    grouped_df = turns_df.join(
        broadcast_if_small(_assign_prefix_groups(turns_df, tree_conversations)),
        "conv_id",
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", "role", "text"))
    )
    turn_contents = F.transform(
        sorted_turns,
        lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    partitioned_df = grouped_df.repartition(
        get_target_parallelism(turns_df.sparkSession), "group"
    )
    collected_df = partitioned_df.groupBy("group", "conv_id").agg(
        turn_contents.alias("turns")
    )
    depth_first_df = collected_df.sortWithinPartitions("group", "turns", "conv_id")
    return depth_first_df.mapInArrow(
        lambda batches: _to_record_batches(build_trees(batches), _TREE_SCHEMA),
        from_arrow_schema(_TREE_SCHEMA),
    )


def decode_conversations(trees_df: DataFrame, ranks_path: str) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Each row has ``conv_id``, ``tree_id``, the ``formatted`` text, its ``turns``, and the unescaped ``loss_text``.
    """
    tokenizer = _tokenizer(trees_df, ranks_path)

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        decode = tokenizer.get().decode
        for batch in batches:
            for row_index, tree in enumerate(
                batch.select(["tree_id", "nodes", "conversations"]).to_pylist()
            ):
                token_ids, loss_weights = (
                    batch[name][row_index].values.to_numpy()
                    for name in ("token_ids", "loss_weights")
                )
                for conversation in tree["conversations"]:
                    last_node = tree["nodes"][conversation["last_node"]]
                    token_indices = np.concatenate(
                        [
                            np.arange(span["start"], span["stop"])
                            for span in [*last_node["ancestors"], last_node]
                        ]
                    )
                    runs = (
                        token_indices[start:stop]
                        for start, stop in pairwise(
                            find_run_boundaries(loss_weights[token_indices] > 0)
                        )
                    )
                    formatted = decode(token_ids[token_indices])
                    yield {
                        "conv_id": conversation["conv_id"],
                        "tree_id": tree["tree_id"],
                        "formatted": formatted,
                        "turns": parse_turns(formatted),
                        "loss_text": "".join(
                            unescape(decode(token_ids[run]))
                            for run in runs
                            if loss_weights[run[0]]
                        ),
                    }

    pruned_df = trees_df.drop("position_ids")
    return pruned_df.mapInArrow(
        lambda batches: _to_record_batches(decode_trees(batches), _CONVERSATION_SCHEMA),
        from_arrow_schema(_CONVERSATION_SCHEMA),
    )


def _assign_prefix_groups(turns_df: DataFrame, max_conversations: int) -> DataFrame:
    """Assign each conversation a ``group`` partition key, by default a hash of its first turn.

    A prefix is hot if more than ``max_conversations`` conversations share it. A conversation with a hot prefix is
    instead keyed by its longest one, with a salt derived from the next turn.
    """
    hashed_df = turns_df.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("content")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "content"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_prefixes_df = (
        hashed_df.withColumn("depth", F.row_number().over(turn_window))
        .withColumn(
            "prefix", F.bit_xor(F.xxhash64("content", "depth")).over(cumulative_window)
        )
        .withColumn(
            "branch",
            F.coalesce(F.lead("prefix").over(turn_window), F.xxhash64("conv_id")),
        )
    )
    with materialized(turn_prefixes_df.drop("turn", "content")) as prefixes_df:
        hot_prefixes_df = materialize(
            prefixes_df.groupBy("prefix")
            .count()
            .where(F.col("count") > max_conversations)
        )
        salt = F.pmod("branch", F.ceil(F.col("count") / max_conversations))
        candidates_df = prefixes_df.join(hot_prefixes_df, "prefix", "left").where(
            (F.col("depth") == 1) | F.col("count").isNotNull()
        )
        return materialize(
            candidates_df.groupBy("conv_id").agg(
                F.max_by(F.xxhash64("prefix", salt), "depth").alias("group")
            )
        )


@dataclass
class _Node:
    """One turn's tokens and, once added to a tree, their position in it."""

    turn: tuple[str, str]
    ids: np.ndarray
    is_learned: np.ndarray
    number: int | None = None
    parent: int | None = None
    start: int = 0
    ancestors: list[tuple[int, int]] = field(default_factory=list)
    n_conversations: int = 0

    def attended(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [
                *self.ancestors[:-1],
                (self.ancestors[-1][0], self.start + len(self.ids)),
            ]
        return [*self.ancestors, (self.start, self.start + len(self.ids))]

    def positions(self) -> np.ndarray:
        """Return the position ids of this node's tokens within their conversations."""
        return np.arange(len(self.ids), dtype=np.int32) + sum(
            stop - start for start, stop in self.ancestors
        )


class _PrefixTree:
    """A prefix tree built incrementally from conversations added in sorted order."""

    def __init__(self, group: int | None = None) -> None:
        self.group, self.n_tokens = group, 0
        self.conversations: list[tuple[int, int]] = []
        self._nodes: list[_Node] = []
        self._last_path: list[_Node] = []

    def shared_path(self, turns: list[tuple[str, str]]) -> list[_Node]:
        """Return the nodes of the longest common prefix with the most recently added conversation."""
        shared_nodes = []
        for node, turn in zip(self._last_path, turns, strict=False):
            if node.turn != turn:
                break
            shared_nodes.append(node)
        return shared_nodes

    def add(self, conv_id: int, path: list[_Node]) -> None:
        """Add a conversation, appending any of its nodes that are not yet in the tree."""
        for parent, node in pairwise([None, *path]):
            if node.number is None:
                node.number, node.start = len(self._nodes), self.n_tokens
                if parent:
                    node.parent, node.ancestors = parent.number, parent.attended()
                self._nodes.append(node)
                self.n_tokens += len(node.ids)
            node.n_conversations += 1
        self._last_path = path
        self.conversations.append((conv_id, path[-1].number))

    def rows(self) -> Iterator[dict]:
        """Yield the tree as a single row, or nothing if it is empty."""
        if nodes := self._nodes:
            yield {
                "tree_id": min(self.conversations)[0],
                "token_ids": np.concatenate([node.ids for node in nodes]),
                "position_ids": np.concatenate([node.positions() for node in nodes]),
                "loss_weights": np.concatenate(
                    [node.is_learned * np.int32(node.n_conversations) for node in nodes]
                ),
                "nodes": [
                    (
                        node.start,
                        node.start + len(node.ids),
                        node.parent,
                        node.ancestors,
                    )
                    for node in nodes
                ],
                "conversations": self.conversations,
            }


def _tokenizer(df: DataFrame, ranks_path: str) -> WorkerCache[ChatTokenizer]:
    with open(ranks_path, "rb") as ranks_file:
        return WorkerCache(df.sparkSession, ChatTokenizer, ranks_file.read())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch[start : start + _BATCH_ROWS].to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _BATCH_ROWS)
    )
