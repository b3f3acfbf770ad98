"""Conversations as token sequences for fine-tuning, with the tokens that the loss covers.

A turn is ``<|im_start|>`` role, line break, text ``<|im_end|>`` line break.
Role and text are encoded apart from one another, and the two control strings
are reserved ids that no text can produce.  Whatever looks like the start of a
control string inside a text (``<``, any backslashes, ``|``) gets one more
backslash, so the formatted text can be read back exactly.  Running sums of
the segments' lengths give each turn's place and mask.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings; their ids follow those of the vocabulary.
CONTROL = ("<|im_start|>", "<|im_end|>")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={c: first + i for i, c in enumerate(CONTROL)})


def escape(text: str) -> str:
    """The text with one backslash more in whatever could start a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """The role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_conversations(turns: DataFrame, vocabulary: str, learnt: tuple[str, ...] = ("assistant",), conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The token sequence of every conversation, one row per turn in order.

    ``position`` counts the turns from 0, ``start`` the ids before the turn, ``ids`` are its own, and ``loss_start`` and
    ``loss_length`` say which of them are text that a model learns to write (the roles ``learnt``; the control ids are
    never among them).  ``vocabulary`` is a file of byte-level BPE ranks that every executor can read.

    Null roles and texts are empty, equal rows are turns of their own, and turns with equal numbers follow one another
    by role, the first 64 characters of their text, and ids.  Turns are encoded where they lie; a conversation of any
    length then streams through its task.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        start, end = ([encoding.encode_single_token(c)] for c in CONTROL)
        for batch in batches:
            ids, loss = [], []
            for name, said in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                head = start + encoding.encode_ordinary(escape_role(name) + "\n")
                body = encoding.encode_ordinary(escape(said))
                ids.append(np.array(head + body + end + encoding.encode_ordinary("\n"), np.int32))
                loss.append((len(head), len(body) if name in learnt else 0))
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conversation", "turn", "start")), pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                                              *(pa.array([x[i] for x in loss], pa.int64()) for i in (0, 1))], names=names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Running sums over the sorted turns; only the sums of the last conversation are carried on."""
        last, turns_before, ids_before = (), 0, 0
        for batch in batches:
            keys, lengths = batch.column("conversation").to_pylist(), batch.column("ids").value_lengths().to_numpy()
            positions, starts = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
            for i, key in enumerate(keys):
                if last != (key,):
                    last, turns_before, ids_before = (key,), 0, 0
                positions[i], starts[i] = turns_before, ids_before
                turns_before, ids_before = turns_before + 1, ids_before + int(lengths[i])
            head, body = (batch.column(c).to_numpy() for c in ("head", "body"))
            yield pa.RecordBatch.from_arrays([batch.column("conversation"), pa.array(positions), pa.array(starts), batch.column("ids"), pa.array(starts + head), pa.array(body)],
                                             names=[conversation, "position", "start", "ids", "loss_start", "loss_length"])

    names = ["conversation", "turn", "start", "ids", "head", "body"]
    said, name = F.coalesce(turns[text], F.lit("")), F.coalesce(turns[role], F.lit(""))
    source = turns.select(turns[conversation].alias("conversation"), turns[turn].alias("turn"), F.concat(name, F.lit("\n"), F.substring(said, 1, 64)).alias("start"),
                          name.alias("role"), said.alias("text"))
    kind, order = (source.schema[c].dataType.simpleString() for c in ("conversation", "turn"))
    encoded = source.mapInArrow(encode, f"conversation {kind}, turn {order}, start string, ids array<int>, head long, body long")
    sorted_turns = encoded.repartition("conversation").sortWithinPartitions("conversation", "turn", "start", "ids").drop("turn", "start")
    return sorted_turns.mapInArrow(place, f"`{conversation}` {kind}, position long, start long, ids array<int>, loss_start long, loss_length long")


def digest_conversations(formatted: DataFrame, vocabulary: str, conversation: str = "conv_id") -> DataFrame:
    """What the token sequences of ``format_conversations`` say when read back, one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` and ``loss_chars`` all
    text under the loss mask; ``formatted_chars`` counts the formatted text's code points.  An empty table gives no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        start, end = CONTROL
        now: list | None = None

        def ended() -> pa.RecordBatch:
            key, n, turns, learnt, masked, chars = now
            values = [key, n, turns.hexdigest(), learnt, masked.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            done = []
            for key, place, ids, first, length in zip(*(batch.column(c).to_pylist() for c in (conversation, "start", "ids", "loss_start", "loss_length"))):
                if now is None or now[0] != key:
                    if now:
                        done.append(ended())
                    now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                whole = encoding.decode(ids)
                name, _, said = whole[len(start):whole.index(end)].partition("\n")
                masked = unescape(encoding.decode(ids[first - place:first - place + length]))
                now[2].update(f"{unescape_role(name)}\n{unescape(said)}\n".encode())
                now[4].update(masked.encode())
                now[1], now[3], now[5] = now[1] + 1, now[3] + len(masked), now[5] + len(whole)
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if now:
            yield ended()

    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    in_order = formatted.repartition(conversation).sortWithinPartitions(conversation, "position")
    return in_order.mapInArrow(read, f"`{conversation}` {formatted.schema[conversation].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                     "loss_chars long, loss_sha256 string, formatted_chars long")
