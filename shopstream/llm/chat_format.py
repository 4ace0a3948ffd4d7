"""Formatting conversations for training, with a loss mask over the assistant's words.

A conversation is rendered whole and encoded once. The tokenizer reports the characters that each token covers, and
since tokens and turns both stand in order, binary search finds the tokens of a turn. Control strings are special
tokens, so none reaches into a text; where a text holds such a string itself, a backslash breaks it up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
TRAINED_ROLE = "assistant"
#: Longer conversations are rendered in parts of whole turns; their tokens are the same.
PART_CHARS = 1_000_000
FORMATTED = (
    "conv_id long, part int, formatted string, ids array<int>, token_starts array<int>, token_ends array<int>, "
    "in_loss array<boolean>"
)
READ = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str, controls: tuple[str, ...]) -> str:
    """Double all backslashes and put one into each control string, after its first character."""
    text = text.replace("\\", "\\\\")
    for control in controls:
        text = text.replace(control, control[0] + "\\" + control[1:])
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def _encoder(path: str):
    """The tokenizer with the control strings added, and all strings that texts may not hold."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer, tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())


def _render(turns: list[tuple[str, str]], vocabulary: str) -> tuple:
    tokenizer, controls = _encoder(vocabulary)
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role, controls) + TEXT, escape(text, controls)
        pieces += [head, body, END]
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    formatted = "".join(pieces)
    encoded = tokenizer.encode(formatted, add_special_tokens=False)
    starts, ends = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2).T
    in_loss = np.zeros(len(starts), dtype=bool)
    for begin, end in spans:
        in_loss[np.searchsorted(ends, begin, side="right") : np.searchsorted(starts, end, side="left")] = True
    return formatted, encoded.ids, starts, ends, in_loss


def format_conversations(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """FORMATTED rows, `part` counting from 0 in each conversation.

    Turns stand in the order of `turn`, nulls first, and among equals in that of role and text. Null roles
    and texts are empty; repeated rows stay; other columns are ignored.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in FORMATTED.split(", ")]
        current, part, turns, size, out = None, 0, [], 0, []
        for batch in batches:
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if turns and (conv != current or size > PART_CHARS):
                    out.append((current, part, *_render(turns, vocabulary)))
                    part, turns, size = part + 1, [], 0
                if conv != current:
                    current, part = conv, 0
                turns.append((role, text))
                size += len(text)
            yield pd.DataFrame(out, columns=names)
            out = []
        if turns:
            yield pd.DataFrame([(current, part, *_render(turns, vocabulary))], columns=names)

    rows = conversations.select(
        F.col("conv_id").cast("long"),
        "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(render, FORMATTED)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    turns = formatted.split(END)[:-1]
    return [tuple(map(unescape, turn.removeprefix(TURN).split(TEXT, 1))) for turn in turns]


def _masked(row: pd.Series) -> list[str]:
    """The stretches of text under the loss mask, unescaped."""
    edge = np.zeros(len(row.formatted) + 1, dtype=np.int32)
    np.add.at(edge, row.token_starts[row.in_loss], 1)
    np.subtract.at(edge, row.token_ends[row.in_loss], 1)
    edges = np.flatnonzero(np.diff(np.cumsum(edge) > 0, prepend=False))
    return [unescape(row.formatted[a:b]) for a, b in zip(edges[0::2], edges[1::2], strict=True)]


def read_back(formatted: DataFrame) -> DataFrame:
    """READ for each conversation, from the rendered text and the mask alone."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in READ.split(", ")]
        current, state = None, None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if state is None or row.conv_id != current:
                    if state is not None:
                        out.append(_told(current, state))
                    current, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(row.formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for text in _masked(row):
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row.formatted)
            yield pd.DataFrame(out, columns=names)
        if state is not None:
            yield pd.DataFrame([_told(current, state)], columns=names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(read, READ)


def _told(conversation: int, state: list) -> tuple:
    turns, said, chars, masked, size = state
    return conversation, turns, said.hexdigest(), chars, masked.hexdigest(), size
