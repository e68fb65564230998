"""Pre-token boundaries from codepoint classes and an associative scan, without a regex.

The split rule is that of the byte-level BPE vocabularies (contractions, then words,
numbers and other signs with one leading space each, then white space).  It is written
here as a small automaton over codepoint classes.  An automaton's steps are functions from
state to state, and composing functions is associative, so the state before every
character comes from a blocked prefix scan over whole arrays instead of a loop over
characters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

# Classes of a character once its neighbours are known.
LETTER, NUMBER, OTHER = 0, 1, 2
SPACE_RUN = 3  # white space followed by more white space or by the end of the text
SPACE_BEFORE = 4  # a single U+0020 right before a visible character, which it joins
BREAK_BEFORE = 5  # any other white space right before a visible character
SHORT_CONTRACTION = 6  # an apostrophe followed by s, t, m or d
LONG_CONTRACTION = 7  # an apostrophe followed by re, ve or ll
TEXT_END = 8

# States: what the characters so far have left open.
FRESH, IN_WORD, IN_NUMBER, IN_OTHER, IN_SPACES, AFTER_SPACE, ONE_LETTER, TWO_LETTERS = range(8)
_OPEN = {LETTER: IN_WORD, NUMBER: IN_NUMBER, OTHER: IN_OTHER}
BLOCK = 256


def _step(state: int, kind: int) -> tuple[bool, int]:
    """(does a pre-token start here, state after) for a character of class ``kind``."""
    if kind == TEXT_END:
        return True, FRESH
    if kind == SPACE_RUN:
        return state != IN_SPACES, IN_SPACES
    if kind == SPACE_BEFORE:
        return True, AFTER_SPACE
    if kind == BREAK_BEFORE:
        return True, FRESH
    if kind in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (IN_OTHER, AFTER_SPACE):
            return False, IN_OTHER
        return True, ONE_LETTER if kind == SHORT_CONTRACTION else TWO_LETTERS
    if kind == LETTER and state in (ONE_LETTER, TWO_LETTERS):
        return False, FRESH if state == ONE_LETTER else ONE_LETTER
    return state not in (_OPEN[kind], AFTER_SPACE), _OPEN[kind]


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(step of each class, compose[f, g], starts[f, class]), functions as small numbers.

    The functions are the closure of the nine steps and the identity, which is number 0.
    There are 15, so a pair of them fits one byte.  ``starts`` tells whether a pre-token
    starts at a character of that class after ``f`` was applied to the first state.
    """
    table = [[_step(s, c) for c in range(9)] for s in range(8)]
    steps = [tuple(table[s][c][1] for s in range(8)) for c in range(9)]
    functions = {tuple(range(8)): 0}
    queue = list(functions)
    for f in queue:
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in functions:
                functions[h] = len(functions)
                queue.append(h)
    compose = np.array([[functions[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint8)
    starts = np.array([[table[f[FRESH]][c][0] for c in range(9)] for f in queue])
    return np.array([functions[g] for g in steps], np.uint8), compose, starts


def _prefixes(steps: np.ndarray) -> np.ndarray:
    """Composition of all steps before each position."""
    compose = _automaton()[1]
    if len(steps) <= BLOCK:
        out, f = np.zeros(len(steps), np.uint8), 0
        for i, g in enumerate(steps.tolist()):
            out[i], f = f, compose[f, g]
        return out
    width = -(-len(steps) // BLOCK)
    padded = np.zeros(width * BLOCK, np.uint8)
    padded[: len(steps)] = steps
    columns = np.ascontiguousarray(padded.reshape(width, BLOCK).T)
    flat, size = compose.ravel(), np.uint8(len(compose))
    f = np.zeros(width, np.uint8)
    for i in range(BLOCK):  # all blocks advance together
        g = columns[i].copy()
        columns[i] = f
        f = flat.take(f * size + g)
    return flat.take(_prefixes(f) * size + columns).T.ravel()[: len(steps)]


@lru_cache(maxsize=1)
def _unicode_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_RUN of every codepoint.

    The members of each property are asked of the tokenizer library, because Unicode
    versions differ between libraries and its own version decides the split.
    """
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE_RUN)):
        members = tiktoken.Encoding("members", pat_str=pattern, special_tokens={}, mergeable_ranks={bytes([i]): i for i in range(256)})
        found = bytes(members.encode_ordinary(text)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def pretoken_starts(texts: list[str]) -> tuple[str, np.ndarray]:
    """All texts joined, each closed by one extra character, and where pre-tokens start.

    The closing characters count as pre-tokens of their own, so a text's pre-tokens are
    those between two of them.
    """
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _unicode_kinds().take(points)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[ends] = TEXT_END

    space = np.flatnonzero(kinds == SPACE_RUN)
    following = kinds[space + 1]
    last = space[(following != SPACE_RUN) & (following != TEXT_END)]
    kinds[last] = np.where(points[last] == 0x20, SPACE_BEFORE, BREAK_BEFORE)

    quote = np.flatnonzero((points == ord("'")) & (kinds == OTHER))
    after = points[np.minimum(quote + 1, len(points) - 1)]
    second = points[np.minimum(quote + 2, len(points) - 1)]
    kinds[quote[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (after == ord(a)) & (second == ord(b))
    kinds[quote[long]] = LONG_CONTRACTION

    steps, _, starts = _automaton()
    before = _prefixes(steps.take(kinds))
    return joined, np.flatnonzero(starts.ravel().take(before * np.uint8(9) + kinds))
