"""Format conversations as prefix trees, so that shared leading turns are computed only once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree, where
each shares a prefix with the previous one. The sort is range-partitioned with the id as the last
key, so a very common prefix is spread over many tasks. Each task then streams through its
partition and emits trees of bounded size. A conversation with a unique first turn forms its own
tree, so it skips the sort and its text is shuffled only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    rank,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.llm.byte_pairs import BytePairs
from panelkit.llm.chat_template import ChatTemplate
from panelkit.llm.texts import balanced_slices, limit_arrow_batch_size

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 1024

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_node: int>>
"""

_CHUNK_BYTES = 2**20


def format_conversations(
    turns_df: DataFrame,
    tokenizer: BytePairs,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    tree_tokens: int = MAX_TREE_TOKENS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    A tree's ``nodes`` are its turns in depth-first order, as half-open intervals of ``token_ids``.
    A token attends to its node's ``ancestors`` and causally within its own node, and
    ``position_ids`` count along that path. ``loss_mask`` covers only the text of ``trained_role``.
    Each conversation appears in exactly one tree's ``conversations``. A new tree is started when
    the current one would exceed ``tree_tokens`` or already holds ``MAX_TREE_CONVERSATIONS``. A
    conversation longer than ``tree_tokens`` is never truncated and gets its own tree.

    A null role or text is treated as empty, null turns sort last, and ties are broken by role and
    text. Duplicate rows become repeated turns. Rows with a null id form a single conversation.
    Extra columns are ignored, and empty input produces no trees.
    """
    template = replace(template, reserved=(*template.reserved, *tokenizer.special))
    escaped_turns = transform(
        "turns",
        lambda t: struct(
            template.heading(t["role"]).alias("heading"),
            template.escape(t["text"]).alias("text"),
            (t["role"] == trained_role).alias("trained"),
        ),
    )
    schema = StructType.fromDDL(TREE_SCHEMA)
    turn_end = template.turn_end

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            c
            for batch in batches
            for c in _tokenise_conversations(batch, tokenizer, turn_end)
        )
        return _to_record_batches(
            _build_prefix_trees(conversations, tree_tokens), to_arrow_schema(schema)
        )

    limit_arrow_batch_size(turns_df.sparkSession)
    return (
        _sort_depth_first(turns_df)
        .withColumn("turns", escaped_turns)
        .mapInArrow(build_trees, schema)
    )


def decode_conversations(
    trees: DataFrame, tokenizer: BytePairs, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation from the tokens its last token attends to, in position order.

    This is the conversation as the model sees it. Returns ``conv_id``, the ``formatted`` text, the
    ``turns`` parsed from it, and ``loss_text``: the unescaped text covered by the loss mask.
    """

    def decode_tree(tree: pa.StructScalar) -> Iterator[dict]:
        ids, positions, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("token_ids", "position_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            node = tree["nodes"][conversation["last_node"]].as_py()
            spans = [
                np.arange(span["start"], span["end"])
                for span in [*node["ancestors"], node]
            ]
            attended = np.concatenate(spans)
            path = attended[positions[attended].argsort(kind="stable")]
            yield {
                "conv_id": conversation["conv_id"],
                "formatted": tokenizer.decode(ids[path]),
                "masked": tokenizer.decode(ids[path[mask[path]]]),
            }

    schema = StructType.fromDDL("conv_id long, formatted string, masked string")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens = batch["token_ids"].value_lengths().to_numpy().astype(np.int64)
            n_paths = batch["conversations"].value_lengths().to_numpy()
            for chunk in balanced_slices(n_tokens * n_paths, _CHUNK_BYTES):
                decoded = [
                    row
                    for tree in batch[chunk].to_struct_array()
                    for row in decode_tree(tree)
                ]
                yield pa.RecordBatch.from_pylist(decoded, to_arrow_schema(schema))

    return trees.mapInArrow(decode_batches, schema).select(
        "conv_id",
        "formatted",
        template.parse(col("formatted")).alias("turns"),
        template.unescape(col("masked")).alias("loss_text"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute counts and checksums to reconcile :func:`decode_conversations` with the source."""
    transcript_sql = (
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def _sort_depth_first(turns_df: DataFrame) -> DataFrame:
    """Aggregate ``turns`` and ``n_bytes`` per conversation, with shared prefixes adjacent."""
    content_exprs = [
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    ]
    # A struct key is never null, so neither join adds a null filter and both reuse one shuffle.
    turns = turns_df.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key", "turn", *content_exprs
    )
    unshared_keys = _find_unshared_conversations(turns).hint("shuffle_hash")
    sorted_turns = expr(
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text))) AS turns"
    )
    unshared, shared = (
        turns.repartition("key")
        .join(unshared_keys, "key", join_type)
        .groupBy("key")
        .agg(sorted_turns, expr("sum(octet_length(text)) AS n_bytes"))
        .select("key.conv_id", "turns", "n_bytes")
        for join_type in ("semi", "anti")
    )
    sort_keys = [expr("transform(turns, t -> xxhash64(t.role, t.text))"), "conv_id"]
    return unshared.union(
        shared.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def _find_unshared_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation whose first turn is untied and unique to it.

    Only hashes are shuffled, not the text.
    """
    conversation_window = Window.partitionBy("key")
    return (
        turns.selectExpr("key", "turn", "xxhash64(role, text) AS opening")
        .withColumn(
            "place", rank().over(conversation_window.orderBy(asc_nulls_last("turn")))
        )
        .where("place = 1")
        .withColumn("n_tied", count("*").over(conversation_window))
        .groupBy("opening")
        .agg(
            expr("sum(n_tied) AS n"), expr("struct(min(key.conv_id) AS conv_id) AS key")
        )
        .where("n = 1")
        .select("key")
    )


class _Turn(NamedTuple):
    """A turn's content, its token ids, and the slice of those covered by the loss mask."""

    content: dict
    ids: np.ndarray
    loss: slice


def _tokenise_conversations(
    batch: pa.RecordBatch, tokenizer: BytePairs, turn_end: str
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Yield the id and tokenised turns of each conversation in a batch.

    Template markers are encoded separately, so no token crosses a loss mask boundary.
    """
    for chunk in balanced_slices(batch["n_bytes"].to_numpy(), _CHUNK_BYTES):
        rows = batch[chunk].to_pylist()
        all_turns = [turn for row in rows for turn in row["turns"]]
        strings = [
            turn_end,
            *{turn[field] for turn in all_turns for field in ("heading", "text")},
        ]
        ids, offsets = tokenizer.encode(pa.array(strings))
        ids_by_string = dict(zip(strings, np.split(ids, offsets[1:])))
        for row in rows:
            turns = []
            for turn in row["turns"]:
                heading = ids_by_string[turn["heading"]]
                text = ids_by_string[turn["text"]]
                loss = slice(len(heading), len(heading) + len(text) * turn["trained"])
                turns.append(
                    _Turn(
                        turn,
                        np.concatenate([heading, text, ids_by_string[turn_end]]),
                        loss,
                    )
                )
            yield row["conv_id"], turns


class _PrefixTree:
    """A prefix tree of turns. Conversations must be added in depth-first order."""

    def __init__(self) -> None:
        self.turns: list[_Turn] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.last_path: list[int] = []
        self.n_tokens = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        """Return the number of leading turns shared with the last conversation added."""
        is_equal = [
            self.turns[node].content == t.content
            for node, t in zip(self.last_path, turns)
        ]
        return [*is_equal, False].index(False)

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        """Add a conversation, creating a node for each turn after the shared prefix."""
        path = self.last_path[: self.shared_turns(turns)]
        for turn in turns[len(path) :]:
            ancestors = self._intervals_through(path[-1]) if path else []
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.ids)
            path.append(len(self.nodes))
            self.nodes.append(
                {"start": start, "end": self.n_tokens, "ancestors": ancestors}
            )
            self.turns.append(turn)
        self.conversations.append({"conv_id": conv_id, "last_node": path[-1]})
        self.last_path = path

    def row(self) -> dict:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        positions = np.arange(self.n_tokens, dtype=np.int32)
        mask = np.zeros(self.n_tokens, bool)
        for node, turn in zip(self.nodes, self.turns):
            prefix_length = sum(
                span["end"] - span["start"] for span in node["ancestors"]
            )
            positions[node["start"] : node["end"]] += prefix_length - node["start"]
            mask[node["start"] :][turn.loss] = True
        return {
            "token_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": positions,
            "loss_mask": mask,
            "nodes": self.nodes,
            "conversations": self.conversations,
        }

    def _intervals_through(self, node_index: int) -> list[dict]:
        """Return the token intervals of a node and its ancestors, merging adjacent ones."""
        node = self.nodes[node_index]
        ancestors = node["ancestors"]
        if ancestors and ancestors[-1]["end"] == node["start"]:
            return [
                *ancestors[:-1],
                {"start": ancestors[-1]["start"], "end": node["end"]},
            ]
        return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_prefix_trees(
    conversations: Iterable[tuple[int | None, list[_Turn]]], tree_tokens: int
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        n_shared = tree.shared_turns(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[n_shared:])
        too_long = n_new_tokens > max(tree_tokens - tree.n_tokens, 0)
        if tree.nodes and (
            not n_shared
            or too_long
            or len(tree.conversations) == MAX_TREE_CONVERSATIONS
        ):
            yield tree
            tree = _PrefixTree()
        tree.add(conv_id, turns)
    if tree.nodes:
        yield tree


def _to_record_batches(
    trees: Iterable[_PrefixTree], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_tokens = [], 0
    for tree in trees:
        rows.append(tree.row())
        n_tokens += tree.n_tokens
        if n_tokens >= _CHUNK_BYTES // 4:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_tokens = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
