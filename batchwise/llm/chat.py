"""Conversations as training text: one string per conversation, its tokens, and a mask over the
tokens that marks what the model should learn to say.

The template is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for every turn. The three markers are
tokens of their own, so no token reaches from a marker into a text. Where a role or text itself
holds ``<|``, backslashes between the two characters keep it apart from a marker; reading the
string back removes them again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED = ("conv_id bigint, part int, n_turns int, formatted string, ids array<int>, "
             "starts array<int>, ends array<int>, loss_mask array<boolean>")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    """Put one more backslash into every ``<``, backslashes, ``|``; the result never holds ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def render(turns: list[tuple[str, str]], learned: set[str]) -> tuple[str, list[tuple[int, int]]]:
    """The string for (role, text) turns, and the sorted character spans of the texts to learn."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role in learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def format_conversations(turns: DataFrame, tokenizer_path: str, *, learned: tuple[str, ...] = ("assistant",),
                         part_chars: int = 4_000_000) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): see ``FORMATTED``.

    Turns are taken in the order of turn, then role and text, so ties and repeated rows have a fixed
    place. Null roles and texts count as empty; rows without a conv_id form one conversation with a
    null id. starts and ends are the tokens' character offsets in ``formatted``. loss_mask is true for
    the tokens of texts whose role is in ``learned``. Rows stream through sorted tasks; a conversation
    of over ``part_chars`` characters continues, between two turns, in further rows with part 1, 2, ...
    that follow each other, so that no task holds more than that and one turn.
    """
    chosen = set(learned)

    def formatted(conv, part, own):
        text, spans = render(own, chosen)
        tokens = _tokenizer(tokenizer_path).encode(text, add_special_tokens=False)
        offsets = np.array(tokens.offsets, np.int32).reshape(-1, 2)
        mask = np.zeros(len(offsets), bool)
        edges = np.array(spans, np.int32).reshape(-1, 2)
        for first, last in zip(*np.searchsorted(offsets[:, 0], edges.T).tolist()):
            mask[first:last] = True
        return conv, part, len(own), text, tokens.ids, offsets[:, 0], offsets[:, 1], mask

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in FORMATTED.split(", ")]
        conv, part, own, size, done, done_size = None, 0, [], 0, [], 0
        for batch in batches:
            for key, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                key = None if pd.isna(key) else int(key)
                if own and (key != conv or size >= part_chars):
                    done.append(formatted(conv, part, own))
                    done_size += size
                    part = part + 1 if key == conv else 0
                    own, size = [], 0
                    if done_size >= part_chars or len(done) >= 2000:
                        yield _table(done, names)
                        done, done_size = [], 0
                conv = key
                own.append((role or "", text or ""))
                size += len(own[-1][0]) + len(own[-1][1])
        if own:
            done.append(formatted(conv, part, own))
        if done:
            yield _table(done, names)

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .mapInPandas(run, FORMATTED))


def _table(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=names)
    return table.astype({"conv_id": "Int64"})


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted string was made from."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_learned(formatted: str, starts, ends, loss_mask) -> list[str]:
    """The texts under the mask: one for each run of marked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], loss_mask, [False])).astype(np.int8)))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums read back from the rows of ``format_conversations``, one row per conversation.

    turns_sha256 covers role, newline, text, newline of every turn; loss_chars and loss_sha256 cover
    the learned texts without anything between them. Parts of one conversation must follow each other
    in a partition, as the formatter leaves them.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in schema.split(", ")]
        state, done = None, []
        for batch in batches:
            for conv, part, text, starts, ends, mask in zip(*(batch[c] for c in (
                    "conv_id", "part", "formatted", "starts", "ends", "loss_mask"))):
                if part == 0:
                    done += [_digest(state)] if state else []
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{body}\n".encode())
                for body in read_learned(text, starts, ends, mask):
                    state[3] += len(body)
                    state[4].update(body.encode())
                state[5] += len(text)
            yield _table(done, names)
            done = []
        if state:
            yield _table([_digest(state)], names)

    return formatted.select("conv_id", "part", "formatted", "starts", "ends", "loss_mask").mapInPandas(run, schema)


def _digest(state: list) -> tuple:
    conv, n_turns, turns, chars, learned, size = state
    return None if pd.isna(conv) else int(conv), n_turns, turns.hexdigest(), chars, learned.hexdigest(), size
