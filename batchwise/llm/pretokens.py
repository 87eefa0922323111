"""Cutting text into pre-tokens, the pieces that byte-level BPE encodes one by one.

The rule: a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, of numbers or of other
visible characters, each with at most one space before it, or white space; white space before a
visible character leaves its last character over. Where a piece starts depends on what came before,
so the rule is written as a small automaton. Every character is a function from states to states.
Composing such functions is associative and gives only a few different ones, so they are numbered
and a table holds their products: blocks of the text are reduced side by side, their results are
chained, and then all blocks replay from their known start. Each step works on arrays over all blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

# character kinds
LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0                　"
# symbols the automaton reads: a kind, refined by the characters after it
SHORT, LONG, PREFIX, LAST = 5, 6, 7, 8  # 's-like, 're-like, a space or another blank before a visible character
FIRST = 9  # added for the first character of a text
# states: free (the next character starts a piece), inside a run, or inside a contraction
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, PREFIXED, TWO_LEFT, ONE_LEFT = range(8)
BLOCK = 256


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point. Letters and numbers are those of tiktoken's Unicode tables, so that
    both cut alike: it drops what a pattern doesn't match, and here every byte is a token."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        matched = bytes(tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=single_bytes,
                                          special_tokens={}).encode_ordinary(every)).decode()
        kinds[[ord(c) for c in matched]] = kind
    kinds[[ord(c) for c in WHITE_SPACE]] = BLANK
    kinds[ord(" ")] = SPACE
    return kinds


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece starts) for symbol * 8 + state."""
    move, start = np.zeros((18, 8), np.uint8), np.ones((18, 8), bool)
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
           SPACE: IN_BLANKS, BLANK: IN_BLANKS, PREFIX: PREFIXED, LAST: FREE}
    for symbol, state in run.items():
        move[symbol] = move[symbol + FIRST] = state
    for symbol in (LETTER, NUMBER, OTHER, SPACE, BLANK):
        start[symbol, run[symbol]] = False
    for symbol in (SHORT, LONG):  # an apostrophe inside a run of others begins no contraction
        move[symbol, IN_OTHERS], start[symbol, IN_OTHERS] = IN_OTHERS, False
    start[:FIRST, PREFIXED] = False
    for symbol in (OTHER, SHORT, LONG):
        move[symbol, PREFIXED] = IN_OTHERS
    move[:FIRST, TWO_LEFT], start[:FIRST, TWO_LEFT] = ONE_LEFT, False
    move[:FIRST, ONE_LEFT], start[:FIRST, ONE_LEFT] = FREE, False
    return move.reshape(-1), start.reshape(-1)


@lru_cache(maxsize=1)
def _products() -> tuple[np.ndarray, np.ndarray]:
    """(functions, table): every composition of characters as a row of next states, and at
    function * 18 + symbol the number of the function that also reads that symbol. Number 0 changes nothing."""
    move = _automaton()[0].reshape(18, 8)
    functions, numbers, table = [tuple(range(8))], {tuple(range(8)): 0}, []
    for function in functions:  # grows while it is read
        for symbol in range(18):
            after = tuple(move[symbol, list(function)].tolist())
            if after not in numbers:
                numbers[after] = len(functions)
                functions.append(after)
            table.append(numbers[after] * 18)
    return np.array(functions), np.array(table)


def piece_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions where pieces start in ``codes``, the code points of texts laid end to end.

    ``firsts`` holds the position of each text's first character; empty texts are left out.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, LETTER + FIRST, np.intp)
    padded[:n] = _symbols(codes, firsts)
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    functions, table = _products()
    whole = np.zeros(blocks, np.intp)  # each block as one function of the state it starts in
    for step in steps:
        whole = table.take(step + whole)
    entry, state = np.zeros(blocks, np.intp), 0
    for k, number in enumerate((whole // 18).tolist()):
        entry[k] = state
        state = functions[number, state]
    move, start = _automaton()
    both = move.astype(np.intp) + 8 * start
    seen = np.empty((BLOCK, blocks), np.uint8)
    for k, step in enumerate(steps):
        result = both.take(step * 8 + entry)
        seen[k] = result
        entry = result & 7
    return np.flatnonzero(seen.T.reshape(-1)[:n] & 8)


def _symbols(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The automaton's input: kinds, refined by what follows within the same text."""
    kinds = _kinds()[codes]
    is_first = np.zeros(len(codes) + 1, bool)
    is_first[firsts] = True
    is_first[-1] = True
    visible_next = np.zeros(len(codes), bool)
    visible_next[:-1] = kinds[1:] < SPACE
    visible_next &= ~is_first[1:]
    symbols = kinds.copy()
    symbols[(kinds == SPACE) & visible_next] = PREFIX
    symbols[(kinds == BLANK) & visible_next] = LAST
    for at in np.flatnonzero(codes == ord("'")):
        if at + 1 < len(codes) and not is_first[at + 1]:
            one = codes[at + 1]
            if one in _ENDS_SHORT:
                symbols[at] = SHORT
            elif at + 2 < len(codes) and not is_first[at + 2] and (one, codes[at + 2]) in _ENDS_LONG:
                symbols[at] = LONG
    symbols[firsts] += FIRST
    return symbols


_ENDS_SHORT = {ord(c) for c in "stmd"}
_ENDS_LONG = {(ord(a), ord(b)) for a, b in ("re", "ve", "ll")}


def cut_texts(texts: list[str], chars_at_once: int = 1_000_000) -> Iterator[list[str]]:
    """The pieces of each text, in order; joined they give the text. An empty text has none.

    Texts are handled together until they hold ``chars_at_once`` characters, which bounds the arrays.
    """
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars_at_once:
            yield from _cut_together(group)
            group, size = [], 0
    yield from _cut_together(group)


def _cut_together(texts: list[str]) -> Iterator[list[str]]:
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.cumsum([0, *map(len, texts)])
    starts = piece_starts(codes, np.unique(edges[:-1][np.diff(edges) > 0]))
    cuts = np.searchsorted(starts, edges).tolist()
    bounds = [*starts.tolist(), len(joined)]
    for first, last in zip(cuts, cuts[1:]):
        own = bounds[first:last + 1]
        yield [joined[a:b] for a, b in zip(own, own[1:])]
