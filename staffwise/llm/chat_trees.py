"""Conversations as prefix trees, for training on shared turns once.

Conversations that open with the same turns are merged into a tree. A sequence lays
such trees out depth first: every shared turn appears once, and each turn carries the
position of its first token on its own path and the intervals of its ancestors, the
only earlier tokens it may attend to besides its own. Tokens are the bytes of the
formatted text.

A turn is written as ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. Where people write
the start of such a control string, or one that tokenizers and other chat formats treat
as special (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``), a backslash goes behind its first
character, one more where there are some already. So no text passes for a control
string, and ``unescape`` gives back exactly what was written. Assistant texts, without
the control strings around them, are under the loss mask.

Conversations are sorted by their paths over the whole cluster and cut into sequences
of bounded size. A tree that needs several sequences repeats in each the turns above
its part; a conversation longer than a sequence has one to itself. Copies of a
conversation share a leaf. Only the turns that a sequence has to spell out travel to
it with their texts.

Defined results: null roles and texts are empty; rows without a turn number come
first; rows with the same turn number are ordered by their digests; repeated rows are
turns of their own; rows without a conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.frames import written

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
#: Tokens of one sequence, about, and the conversations that may share it.
SEQUENCE_TOKENS = 1 << 16
SEQUENCE_CONVERSATIONS = 4096
NO_TURN = -(1 << 63)

INTERVAL = "struct<start: int, stop: int>"
SEQUENCE = (
    "tokens binary, "
    f"turns array<struct<start: int, stop: int, position: int, parent: int, loss: {INTERVAL}, sees: array<{INTERVAL}>>>, "
    "conversations array<struct<conv_id: long, leaf: int>>")
_INTERVAL = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_TURN = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("position", pa.int32()), ("parent", pa.int32()),
                   ("loss", _INTERVAL), ("sees", pa.list_(_INTERVAL))])
_CONVERSATION = pa.struct([("conv_id", pa.int64()), ("leaf", pa.int32())])

#: First character, backslashes and rest of a control string.
CONTROL = re.compile(rb"([<\[])(\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(rb"([<\[])\\(\\*)(\||/?s>|/?INST\])")


def escape(text: bytes) -> bytes:
    return CONTROL.sub(rb"\1\\\2\3", text)


def unescape(text: bytes) -> bytes:
    return ESCAPED.sub(rb"\1\2\3", text)


def format_turn(role: bytes, text: bytes) -> tuple[bytes, int, int]:
    """A formatted turn, and where its escaped text starts and stops."""
    head, body = TURN + escape(role) + TEXT, escape(text)
    return head + body + END, len(head), len(head) + len(body)


def read_turn(tokens: bytes) -> tuple[bytes, bytes]:
    """Role and text of a formatted turn, as they were written."""
    role, text = tokens[len(TURN): -len(END)].split(TEXT, 1)
    return unescape(role), unescape(text)


def _common(a: list, b: list) -> int:
    """How many leading entries two lists share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _cut_sequences(batches: Iterator[pa.RecordBatch], max_tokens: int, max_conversations: int) -> Iterator[pa.RecordBatch]:
    """Assign conversations, sorted by path, to sequences, and say from which turn on each is new."""
    path, sequence, place, tokens = [], None, 0, 0
    for batch in batches:
        out = []
        for conv_id, turns in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns")), strict=True):
            own = [t["digest"] for t in turns]
            shared = _common(path, own)
            added = sum(t["size"] for t in turns[shared:])
            if not place or place == max_conversations or (added and tokens + added > max_tokens):
                shared, sequence, place, tokens = 0, conv_id, 0, 0
                added = sum(t["size"] for t in turns)
            new = turns[shared] if shared < len(turns) else {"turn": None, "digest": None}
            out.append((conv_id, sequence, place, new["turn"], new["digest"]))
            path, place, tokens = own, place + 1, tokens + added
        if out:
            columns = zip(*out, strict=True)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["conv_id", "sequence", "place", "new_turn", "new_digest"])


def _lay_out(group: pa.Table) -> pa.Table:
    """One sequence from the turns of its conversations."""
    group = group.sort_by([("place", "ascending"), ("turn", "ascending"), ("digest", "ascending")])
    tokens, turns, members, at = [], [], [], 0
    path, nodes = [], []
    places = group.column("place").to_numpy()
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    rows = list(zip(*(group.column(c).to_pylist() for c in ("digest", "role", "text")), strict=True))
    ids = group.column("conv_id").take(pa.array(starts)).to_pylist()
    for conv_id, a, z in zip(ids, starts, np.append(starts[1:], len(rows)), strict=True):
        own = [digest for digest, _, _ in rows[a:z]]
        shared = _common(path, own)
        nodes = nodes[:shared]
        for _, role, text in rows[a + shared: z]:
            piece, first, last = format_turn(role, text)
            parent = nodes[-1] if nodes else -1
            above = turns[parent] if nodes else None
            sees = []
            if above:
                sees = [*above["sees"], {"start": above["start"], "stop": above["stop"]}]
                if len(sees) > 1 and sees[-2]["stop"] == above["start"]:
                    sees[-2:] = [{"start": sees[-2]["start"], "stop": above["stop"]}]
            nodes.append(len(turns))
            turns.append({
                "start": at, "stop": at + len(piece), "parent": parent, "sees": sees,
                "position": above["position"] + above["stop"] - above["start"] if above else 0,
                "loss": {"start": at + first, "stop": at + last} if role == b"assistant" else None})
            tokens.append(piece)
            at += len(piece)
        path = own
        members.append({"conv_id": conv_id, "leaf": nodes[-1]})
    return pa.table({"tokens": pa.array([b"".join(tokens)], pa.binary()), "turns": pa.array([turns], pa.list_(_TURN)),
                     "conversations": pa.array([members], pa.list_(_CONVERSATION))})


def chat_sequences(conversations: DataFrame, max_tokens: int = SEQUENCE_TOKENS,
                   max_conversations: int = SEQUENCE_CONVERSATIONS) -> DataFrame:
    """Training sequences of all conversations: tokens, turns and the leaf of each conversation.

    ``turns`` gives per turn its tokens (start, stop), the position of the first one,
    its parent turn (-1: none), the loss interval of an assistant's text and the
    intervals of its ancestors. A conversation is the path from its leaf to the root.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("turn"),
        role.cast("binary").alias("role"), text.cast("binary").alias("text"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"))
    overhead = len(TURN + TEXT + END)
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", "digest", (F.octet_length("text") + F.octet_length("role") + overhead).alias("size")))).alias("turns"))
    # Sorted by path and id, copies of one conversation spread over as many tasks as they need.
    paths = paths.withColumn("path", F.col("turns.digest")).repartitionByRange("path", "conv_id")
    plan = paths.sortWithinPartitions("path", "conv_id").select("conv_id", "turns").mapInArrow(
        lambda batches: _cut_sequences(batches, max_tokens, max_conversations),
        "conv_id long, sequence long, place int, new_turn long, new_digest binary")
    plan = written(plan, "chat_plan").withColumnRenamed("conv_id", "id")
    new = (F.col("turn") > F.col("new_turn")) | ((F.col("turn") == F.col("new_turn")) & (F.col("digest") >= F.col("new_digest")))
    placed = rows.join(plan, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "sequence", "place", "conv_id", "turn", "digest", "role", F.when(new, F.col("text")).alias("text"))
    return placed.groupBy("sequence").applyInArrow(_lay_out, SEQUENCE)


def position_ids(turns: list) -> np.ndarray:
    """The position of every token of a sequence on its own path."""
    return np.concatenate([np.arange(t["stop"] - t["start"]) + t["position"] for t in turns])


def attention_mask(turns: list) -> np.ndarray:
    """Which tokens (columns) each token of a sequence (rows) may attend to, for short sequences."""
    size = max(t["stop"] for t in turns)
    mask = np.zeros((size, size), bool)
    for t in turns:
        a, z = t["start"], t["stop"]
        mask[a:z, a:z] = np.tri(z - a, dtype=bool)
        for seen in t["sees"]:
            mask[a:z, seen["start"]: seen["stop"]] = True
    return mask


def read_back(sequences: DataFrame) -> DataFrame:
    """What the sequences say about each conversation, read from their tokens.

    Per conversation: its turns and their digest, the characters under the loss mask
    and their digest, and the characters of its formatted text.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tokens, turns, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Every turn continues the digests of the turn above it.
                states: list[tuple] = []
                for t in turns:
                    above = states[t["parent"]] if t["parent"] >= 0 else (0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                    n, said, n_loss, learned, size = above
                    piece = tokens[t["start"]: t["stop"]]
                    role, text = read_turn(piece)
                    said = said.copy()
                    said.update(role + b"\n" + text + b"\n")
                    if t["loss"]:
                        target = unescape(tokens[t["loss"]["start"]: t["loss"]["stop"]])
                        learned = learned.copy()
                        learned.update(target)
                        n_loss += len(target.decode())
                    states.append((n + 1, said, n_loss, learned, size + len(piece.decode())))
                for m in members:
                    n, said, n_loss, learned, size = states[m["leaf"]]
                    out.append((m["conv_id"], n, said.hexdigest(), n_loss, learned.hexdigest(), size))
            if out:
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return sequences.select("tokens", "turns", "conversations").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
