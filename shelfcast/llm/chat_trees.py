"""Format conversations as prefix trees, so that shared leading turns are computed once.

Sorting conversations by their turn hashes gives the depth-first order of their trie. The sort order
is computed without shuffling the text. Subtrees too large for one task, such as all chats with the
same system prompt, are hash-partitioned into groups by their next turn. Each task then streams its
groups and appends only the turns after the prefix a conversation shares with the previous one.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.chat_template import ChatTemplate, Turn, TurnCodec, load_ranks
from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import materialize, staged

MAX_TOKENS = 8192
# Target group size, in bytes per token of a full tree. This gives a few trees per group.
_GROUP_BYTES_PER_TOKEN = 16
_TURN_OVERHEAD_BYTES = 16
_RECORDS_PER_BATCH = 128

_TREE_SCHEMA = """tokens array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start int, end int, parent int, n_conversations int,
        ancestors array<struct<start int, end int>>>>,
    conversations array<struct<conv_id long, node int>>"""
_CONVERSATION_SCHEMA = """conv_id long, turns array<struct<role string, text string>>,
    formatted string, loss_text string, n_tokens long, n_shared_tokens long"""


def format_chat_trees(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    - ``tokens``: each distinct turn of the tree once, in depth-first order, with ``loss_mask``.
    - ``position_ids``: the position of each token within the conversations that contain it.
    - ``nodes``: for each turn, its token range ``[start, end)``, its ``parent`` (-1 for the root),
      the number of conversations that contain it, and the intervals of its ``ancestors``. A token
      attends to those intervals and to the preceding tokens in its own node.
    - ``conversations``: each ``conv_id`` with the ``node`` of its last turn.

    A tree that would exceed ``max_tokens`` continues in a new row, which repeats the shared turns.
    Like a document, a conversation is a single record and is never split, so one that exceeds the
    limit produces an oversized row. Null roles and texts are treated as empty. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows become repeated turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns an
    empty result.
    """
    turn_rows = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    group_assignments = _assign_prefix_groups(
        turn_rows, max_tokens * _GROUP_BYTES_PER_TOKEN
    )
    sorted_turns = (
        lookup_join(turn_rows, group_assignments, ["chat"])
        .withColumn("group", F.coalesce("group", F.xxhash64("chat")))
        .repartition("group")
        .sortWithinPartitions(
            "group", "place", "chat", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("group", "chat.conv_id", "role", "text")
    )
    pack = partial(_pack_trees, max_tokens=max_tokens)
    return _map_records(sorted_turns, pack, _TREE_SCHEMA, template, vocabulary)


def decode_conversations(
    trees: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, ``turns``, the ``formatted`` text, the unescaped ``loss_text`` selected by
    the loss mask, ``n_tokens``, and ``n_shared_tokens`` (tokens shared with other conversations).
    Fails if a conversation's position ids are not consecutive starting from 0.
    """
    return _map_records(
        trees, _unpack_trees, _CONVERSATION_SCHEMA, template, vocabulary
    )


def _assign_prefix_groups(turns: DataFrame, group_bytes: int) -> DataFrame:
    """Assign a ``group`` and depth-first rank (``place``) to each chat that shares its first turn.

    A prefix needs one group per ``group_bytes`` of the chats in its subtree. At its deepest prefix
    that needs several groups, a chat is bucketed by its next turn, or by its id if it ends there.
    """
    chat_window = Window.partitionBy("chat")
    depth_window = chat_window.orderBy("depth")
    turn_bytes = F.octet_length("text") + _TURN_OVERHEAD_BYTES
    hashed_turns = (
        turns.select(
            "chat",
            "turn",
            F.xxhash64("role", "text").alias("hash"),
            turn_bytes.alias("size"),
        )
        .withColumn(
            "depth",
            F.row_number().over(chat_window.orderBy(F.asc_nulls_last("turn"), "hash")),
        )
        .select(
            *("chat", "depth", "hash"),
            F.sum("size").over(chat_window).alias("weight"),
            F.bit_xor(F.xxhash64("depth", "hash")).over(depth_window).alias("prefix"),
            F.coalesce(F.lead("hash").over(depth_window), F.xxhash64("chat")).alias(
                "onward"
            ),
        )
    )
    with staged(hashed_turns) as hashed_turns:
        prefixes = hashed_turns.groupBy("prefix", "depth").agg(
            F.count("*").alias("n_chats"),
            F.ceil(F.sum("weight") / group_bytes).alias("n_groups"),
        )
        with staged(
            prefixes.where("n_chats > 1 AND (depth = 1 OR n_groups > 1)")
        ) as shared_prefixes:
            group_id = F.xxhash64("prefix", F.pmod("onward", "n_groups"))
            chats = lookup_join(
                hashed_turns, shared_prefixes, ["prefix", "depth"]
            ).groupBy("chat")
            chats = chats.agg(
                F.max_by(group_id, F.when(F.col("n_chats") > 1, F.col("depth"))).alias(
                    "group"
                ),
                F.sort_array(F.collect_list(F.struct("depth", "hash")))["hash"].alias(
                    "path"
                ),
            )
            dfs_rank = F.row_number().over(
                Window.partitionBy("group").orderBy("path", "chat")
            )
            assigned_chats = chats.where(F.col("group").isNotNull())
            return materialize(
                assigned_chats.select("chat", "group", dfs_rank.alias("place"))
            )


def _map_records(
    df: DataFrame, convert, schema: str, template: ChatTemplate, vocabulary: str | None
) -> DataFrame:
    """Stream each partition through ``convert(batches, codec)``, which yields records."""
    ranks: Broadcast = df.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = []
        for record in convert(batches, TurnCodec(ranks.value, template)):
            records.append(record)
            if len(records) == _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(process_partition, schema)


class _PrefixTree:
    """A prefix tree built depth first. ``_path`` holds the nodes of the last conversation added."""

    def __init__(self):
        self.tokens = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.conversations = [], []
        self._path: list[int] = []

    def add(
        self, conv_id: int | None, encoded_turns: list[tuple[list, list]], n_shared: int
    ) -> None:
        """Add a conversation that shares its first ``n_shared`` turns with the previous one."""
        del self._path[n_shared:]
        for tokens, mask in encoded_turns[n_shared:]:
            self._grow(tokens, mask)
        for node in self._path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "node": self._path[-1]})

    def _grow(self, tokens: list[int], mask: list[bool]) -> None:
        parent = self._path[-1] if self._path else -1
        ancestors = _attention_intervals(self.nodes[parent]) if self._path else []
        position = sum(span["end"] - span["start"] for span in ancestors)
        span = {"start": len(self.tokens), "end": len(self.tokens) + len(tokens)}
        self._path.append(len(self.nodes))
        self.nodes.append(
            {**span, "parent": parent, "n_conversations": 0, "ancestors": ancestors}
        )
        self.tokens += tokens
        self.loss_mask += mask
        self.position_ids += range(position, position + len(tokens))


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    spans = node["ancestors"]
    if spans and spans[-1]["end"] == node["start"]:
        return [*spans[:-1], {"start": spans[-1]["start"], "end": node["end"]}]
    return [*spans, {"start": node["start"], "end": node["end"]}]


def _pack_trees(
    batches: Iterable[pa.RecordBatch], codec: TurnCodec, max_tokens: int
) -> Iterator[dict]:
    tree, prev_group = _PrefixTree(), None
    prev_turns: list[Turn] = []
    encoded_turns: list[tuple[list, list]] = []
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (group, conv_id), conv_rows in groupby(rows, key=lambda row: row[:2]):
        turns = [row[2:] for row in conv_rows]
        max_shared = min(len(turns), len(prev_turns)) if group == prev_group else 0
        n_shared = next(
            (i for i in range(max_shared) if turns[i] != prev_turns[i]), max_shared
        )
        encoded_turns[n_shared:] = map(codec.encode, turns[n_shared:])
        n_new_tokens = sum(len(tokens) for tokens, _ in encoded_turns[n_shared:])
        if not n_shared or (
            n_new_tokens and len(tree.tokens) + n_new_tokens > max_tokens
        ):
            if tree.conversations:
                yield vars(tree)
            tree, n_shared = _PrefixTree(), 0
        tree.add(conv_id, encoded_turns, n_shared)
        prev_turns, prev_group = turns, group
    if tree.conversations:
        yield vars(tree)


def _unpack_trees(
    batches: Iterable[pa.RecordBatch], codec: TurnCodec
) -> Iterator[dict]:
    for tree in (tree for batch in batches for tree in batch.to_struct_array()):
        tokens, positions, loss_mask = (
            np.asarray(tree[name].values)
            for name in ("tokens", "position_ids", "loss_mask")
        )
        nodes = tree["nodes"].as_py()
        is_shared = np.zeros(len(tokens), bool)
        for node in nodes:
            is_shared[node["start"] : node["end"]] = node["n_conversations"] > 1
        for chat in tree["conversations"].as_py():
            spans = _attention_intervals(nodes[chat["node"]])
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            if not np.array_equal(positions[indices], np.arange(len(indices))):
                raise ValueError(
                    f"conversation {chat['conv_id']} has broken position ids"
                )
            formatted = codec.decode(tokens[indices].tolist())
            loss_text = codec.decode(tokens[indices[loss_mask[indices]]].tolist())
            yield {
                "conv_id": chat["conv_id"],
                "turns": codec.template.parse(formatted),
                "formatted": formatted,
                "loss_text": codec.template.unescape(loss_text),
                "n_tokens": len(indices),
                "n_shared_tokens": int(is_shared[indices].sum()),
            }
