"""Pack conversations into prefix trees so that shared prefixes are trained on only once.

Sorting conversations by their turn sequence gives a depth-first traversal of the prefix tree, so
each one adds only the turns after its common prefix with the previous one. Spark's range
partitioning splits the sorted rows evenly, which spreads a very common prefix over many packs
instead of skewing one task. Conversations with a unique first turn have no prefix to share, so
they are packed in the partition where their turns were grouped, avoiding that second shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    isnull,
    make_valid_utf8,
    rank,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from offblock.llm import workers
from offblock.llm.bpe import ID_TYPE, Tokenizer
from offblock.llm.chat_template import ChatTemplate, Turn
from offblock.llm.columns import or_empty
from offblock.llm.workers import Batches
from offblock.scratch import materialize_join_side, materialize

# Duplicate conversations add no tokens to a pack, so the conversation count needs its own limit.
MAX_PACK_CONVERSATIONS = 1024

_SPAN = {"start": pa.int32(), "end": pa.int32()}
_NODE = _SPAN | {
    "parent": pa.int32(),
    "weight": pa.int32(),
    "attends": pa.list_(pa.struct(_SPAN)),
}
_PACKS = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "node": pa.int32()})
        ),
    }
)
_UNPACKED = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


class TurnTokens(NamedTuple):
    """Token IDs and loss mask for a single turn."""

    ids: np.ndarray
    loss_mask: np.ndarray


@dataclass(frozen=True)
class ChatFormat:
    """Tokenizes chat turns. The template's three delimiters get the IDs after the vocabulary."""

    tokenizer: Tokenizer
    template: ChatTemplate = field(default_factory=ChatTemplate)
    loss_role: str = "assistant"

    def encode(self, turn: Turn) -> TurnTokens:
        """Tokenize a turn. The loss mask is true only for the text of ``loss_role`` turns."""
        role_start, role_end, turn_end = self._packed_marks
        role, text = (
            self.tokenizer.encode(self.template.escaped(part)) for part in turn
        )
        ids = np.frombuffer(role_start + role + role_end + text + turn_end, ID_TYPE)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[len(role) // ID_TYPE.itemsize + 2 : -1] = turn[0] == self.loss_role
        return TurnTokens(ids, loss_mask)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` into formatted text bytes and token boundary offsets."""
        return self._with_marks.decode(ids)

    @cached_property
    def _with_marks(self) -> Tokenizer:
        return self.tokenizer.with_special_tokens(self.template.marks)

    @cached_property
    def _packed_marks(self) -> list[bytes]:
        special_ids = range(self.tokenizer.size, self._with_marks.size)
        return [
            token_id.to_bytes(ID_TYPE.itemsize, "little") for token_id in special_ids
        ]


def pack_conversations(
    df: DataFrame, chat_format: ChatFormat, max_tokens: int = 16_384
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training sequence.

    - ``token_ids``: each turn of the prefix tree once, depth first, aligned with ``loss_mask``.
    - ``position_ids``: positions relative to the start of the conversation, not the pack.
    - ``nodes``: one per turn, with its token span (``start`` to ``end``, exclusive), ``parent``,
      ``weight`` (the number of conversations sharing it) and ``attends`` (the ancestor spans it
      attends to in addition to its own earlier tokens).
    - ``conversations``: the last ``node`` of each ``conv_id``.

    A pack has at most ``max_tokens`` tokens unless a single conversation is longer; nothing is
    truncated. Null roles and texts are treated as empty, and null turn numbers sort last. Rows
    with duplicate turn numbers are all kept, ordered by role and text. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no packs.
    """
    broadcast = workers.broadcast_once(df.sparkSession.sparkContext, chat_format)

    def pack_batches(batches: Batches) -> Batches:
        conversations = (
            (row["conv_id"], [(turn["role"], turn["text"]) for turn in row["turns"]])
            for batch in batches
            for row in batch.to_pylist()
        )
        for pack in _build_packs(conversations, broadcast.value, max_tokens):
            yield pa.RecordBatch.from_pylist([pack.as_row()], _PACKS)

    role, text = (
        make_valid_utf8(or_empty(name)).alias(name) for name in ("role", "text")
    )
    # Wrap the ID in a struct to make the join key null-safe.
    join_key = struct(col("conv_id").cast("long").alias("conv_id")).alias("key")
    df = df.select(join_key, "turn", role, text)
    shared_keys_df = materialize_join_side(_find_shared_prefix_keys(df), "sharing")
    path = transform("turns", lambda turn: xxhash64(turn.role, turn.text))
    shared_df = _collect_turns(df.join(shared_keys_df, "key", "left_semi")).withColumn(
        "path", path
    )
    depth_first_df = shared_df.orderBy("path", "conv_id").drop("path")
    unique_df = _collect_turns(
        df.join(shared_keys_df, "key", "left_anti")
    ).sortWithinPartitions("conv_id")
    return workers.map_batches(unique_df, pack_batches, _PACKS).union(
        workers.map_batches(depth_first_df, pack_batches, _PACKS)
    )


def unpack_conversations(packs_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Reconstruct each conversation from the tokens its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` (``role`` and ``text``), and
    ``loss_text``, the unescaped text of all tokens where the loss mask is true.
    """
    broadcast = workers.broadcast_once(packs_df.sparkSession.sparkContext, chat_format)

    def unpack_batches(batches: Batches) -> Batches:
        for batch in batches:
            for pack in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(
                    list(_unpack(pack, broadcast.value)), _UNPACKED
                )

    projected_df = packs_df.select("token_ids", "loss_mask", "nodes", "conversations")
    return workers.map_batches(projected_df, unpack_batches, _UNPACKED)


def _find_shared_prefix_keys(df: DataFrame) -> DataFrame:
    """Return the keys of conversations that may share a first turn. Shuffles hashes, not text."""
    turn_window = Window.partitionBy("key").orderBy(asc_nulls_last("turn"))
    first_turns_df = materialize(
        df.select("key", "turn", xxhash64("role", "text").alias("opening"))
        .withColumn("place", rank().over(turn_window))
        .where("place = 1")
        .select("key", "opening"),
        "openings",
    )
    shared_df = first_turns_df.groupBy("opening").count().where("count > 1")
    return first_turns_df.join(
        materialize_join_side(shared_df, "shared"), "opening", "left_semi"
    ).select("key")


def _collect_turns(df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` with its sorted ``turns``."""
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    return (
        df.groupBy("key")
        .agg(sorted_turns.alias("turns"))
        .select("key.conv_id", "turns")
    )


class _Pack:
    """A prefix tree of turns, built in depth-first order."""

    def __init__(self):
        self.size = 0
        self.conversations: list[dict] = []
        self._nodes: list[dict] = []
        self._tokens: list[TurnTokens] = []
        self._path: list[int] = []

    def add(
        self, conv_id: int | None, turns: list[TurnTokens], prefix_len: int
    ) -> None:
        """Add a conversation that shares its first ``prefix_len`` turns with the previous one."""
        del self._path[prefix_len:]
        for tokens in turns[len(self._path) :]:
            parent = self._path[-1] if self._path else None
            ancestor_spans = (
                [] if parent is None else _attention_spans(self._nodes[parent])
            )
            span = {"start": self.size, "end": self.size + len(tokens.ids)}
            self._path.append(len(self._nodes))
            self._nodes.append(
                span | {"parent": parent, "weight": 0, "attends": ancestor_spans}
            )
            self._tokens.append(tokens)
            self.size = span["end"]
        for node_index in self._path:
            self._nodes[node_index]["weight"] += 1
        self.conversations.append({"conv_id": conv_id, "node": self._path[-1]})

    def as_row(self) -> dict:
        start_positions = [sum(map(_length, node["attends"])) for node in self._nodes]
        lengths = list(map(_length, self._nodes))
        positions = workers.concat_ranges(np.array(start_positions), np.array(lengths))
        return {
            "token_ids": np.concatenate(
                [tokens.ids for tokens in self._tokens], dtype=np.int32
            ),
            "position_ids": positions.astype(np.int32),
            "loss_mask": np.concatenate([tokens.loss_mask for tokens in self._tokens]),
            "nodes": self._nodes,
            "conversations": self.conversations,
        }


def _build_packs(
    conversations: Iterable[tuple[int | None, list[Turn]]],
    chat_format: ChatFormat,
    max_tokens: int,
) -> Iterator[_Pack]:
    pack, prev_turns, encoded = _Pack(), [], []
    for conv_id, turns in conversations:
        matches = [turn == prev_turn for turn, prev_turn in zip(turns, prev_turns)]
        prefix_len = [*matches, False].index(False)
        prev_turns, encoded = turns, encoded[:prefix_len] + list(
            map(chat_format.encode, turns[prefix_len:])
        )
        new_size = pack.size + sum(len(tokens.ids) for tokens in encoded[prefix_len:])
        if pack.size and (
            new_size > max_tokens or len(pack.conversations) == MAX_PACK_CONVERSATIONS
        ):
            yield pack
            pack = _Pack()
        pack.add(conv_id, encoded, prefix_len)
    if pack.size:
        yield pack


def _unpack(pack: pa.StructScalar, chat_format: ChatFormat) -> Iterator[dict]:
    data, offsets = chat_format.decode(pack["token_ids"].values.to_numpy())
    loss_mask = (
        pack["loss_mask"].values.to_numpy(zero_copy_only=False).repeat(np.diff(offsets))
    )
    nodes = pack["nodes"].values
    for conversation in pack["conversations"].as_py():
        spans = _attention_spans(nodes[conversation["node"]].as_py())
        byte_slices = [
            slice(offsets[span["start"]], offsets[span["end"]]) for span in spans
        ]
        formatted = b"".join(data[part] for part in byte_slices).decode()
        loss_text = b"".join(
            data[part][loss_mask[part]] for part in byte_slices
        ).decode()
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": chat_format.template.parse(formatted),
            "loss_text": chat_format.template.unescaped(loss_text),
        }


def _attention_spans(node: dict) -> list[dict]:
    """Return the token spans of a node and its ancestors, merging adjacent spans."""
    spans, start = node["attends"], node["start"]
    if spans and spans[-1]["end"] == start:
        spans, start = spans[:-1], spans[-1]["start"]
    return [*spans, {"start": start, "end": node["end"]}]


def _length(span: dict) -> int:
    return span["end"] - span["start"]
