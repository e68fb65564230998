"""Secrets in texts: fixed rules, and credential formats learned from what the rules find.

The values that the rules find are labelled credentials.  For each kind a probabilistic
automaton is inferred from a bounded number of them: a prefix tree whose states are merged
while their futures are statistically alike.  Every token that could be a credential is then
scored, whole and from each separator in it, and what is as likely as the labelled ones is
reported too, with or without a telling word before it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.llm.arrow import text_chunks

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_PART = re.compile(r"[A-Za-z0-9+]+(?:=+(?![A-Za-z0-9+]))?")
LONGEST = 256
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.DOTALL)


def rule_spans(text: str, tokens: list[re.Match]) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the fixed rules' matches.

    ``tokens`` are the runs of 16 or more credential characters, which contain every
    access key and every long hexadecimal number.
    """
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), m.end(), "assign", m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for token in tokens:
        for kind, pattern, least in (("access", _ACCESS, 20), ("hex", _HEX, 24)):
            found += [(m.start(), m.end(), kind, m[0]) for m in pattern.finditer(text, token.start(), token.end()) if m.end() - m.start() >= least]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _symbol(char: str) -> str:
    """Characters that credentials use alike are one symbol: digits, a-f, g-z and A-Z."""
    if char.isdigit():
        return "0"
    if char.islower():
        return "a" if char <= "f" else "g"
    return "A" if char.isupper() else char


@dataclass
class State:
    passed: int = 0
    ended: int = 0
    taken: dict[str, int] = field(default_factory=lambda: defaultdict(int))
    next: dict[str, State] = field(default_factory=dict)


class FormatAutomaton:
    """Probabilistic automaton of one kind of credential."""

    def __init__(self, values: list[str], alpha: float = 0.01):
        self.start = State()
        for value in values:
            state = self.start
            state.passed += 1
            for symbol in map(_symbol, value):
                state.taken[symbol] += 1
                state = state.next.setdefault(symbol, State())
                state.passed += 1
            state.ended += 1
        self.slack = math.sqrt(math.log(2 / alpha) / 2)
        self._merge_states()
        self.least = min(map(self.score, values))

    def _merge_states(self) -> None:
        kept = [self.start]
        border = [(self.start, symbol) for symbol in sorted(self.start.next)]
        while border:
            parent, symbol = border.pop(0)
            state = parent.next[symbol]
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
                border += [(state, s) for s in sorted(state.next)]
            else:
                parent.next[symbol] = twin
                before = {id(k): set(k.next) for k in kept}
                self._fold(twin, state)
                border += [(k, s) for k in kept for s in sorted(set(k.next) - before[id(k)])]

    def _alike(self, a: State, b: State) -> bool:
        """Whether the shares of endings and of next symbols differ by chance only."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            bound = self.slack * (a.passed**-0.5 + b.passed**-0.5)
            if abs(a.ended / a.passed - b.ended / b.passed) > bound:
                return False
            if any(abs(a.taken.get(s, 0) / a.passed - b.taken.get(s, 0) / b.passed) > bound for s in {*a.next, *b.next}):
                return False
            todo += [(a.next[s], b.next[s]) for s in b.next if s in a.next]
        return True

    def _fold(self, into: State, tree: State) -> None:
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            into.passed += tree.passed
            into.ended += tree.ended
            for symbol, n in tree.taken.items():
                into.taken[symbol] += n
            for symbol, child in tree.next.items():
                if symbol in into.next:
                    todo.append((into.next[symbol], child))
                else:
                    into.next[symbol] = child

    def score(self, value: str) -> float:
        """Mean log probability of the value's symbols and its end."""
        state, total = self.start, 0.0
        for symbol in map(_symbol, value):
            if symbol not in state.next:
                return -math.inf
            total += math.log(state.taken[symbol] / state.passed)
            state = state.next[symbol]
        return (total + math.log(state.ended / state.passed)) / (len(value) + 1) if state.ended else -math.inf

    def accepts(self, value: str) -> bool:
        return self.score(value) >= self.least

    def accepted_end(self, text: str, start: int, ends: set[int]) -> int:
        """The last of ``ends`` up to which the text from ``start`` is accepted, or -1."""
        state, total, found = self.start, 0.0, -1
        for at, symbol in enumerate(map(_symbol, text[start : start + LONGEST]), start + 1):
            if symbol not in state.next:
                break
            total += math.log(state.taken[symbol] / state.passed)
            state = state.next[symbol]
            if at in ends and state.ended and (total + math.log(state.ended / state.passed)) / (at - start + 1) >= self.least:
                found = at
        return found


def labelled(docs: DataFrame, most: int, text_col: str = "text") -> dict[str, list[str]]:
    """At most ``most`` different values of each kind that the rules find, chosen by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            found = sorted({(kind, value) for text in texts for _, _, kind, value in rule_spans(text, list(_TOKEN.finditer(text))) if 16 <= len(value) <= LONGEST})
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["kind", "value"])

    values = docs.select(F.lit(0), text_col).mapInArrow(run, "kind string, value string")
    chosen = {kind: [] for kind in KINDS[:3]}
    order = F.xxhash64("value")
    leading = values.groupBy("kind", F.pmod(order, F.lit(most)).alias("slot")).agg(F.min(F.struct(order.alias("h"), "value")).alias("first"))
    for row in leading.collect():  # one value for each kind and slot
        chosen[row.kind].append(row.first.value)
    return {kind: sorted(v) for kind, v in chosen.items()}


def learn_formats(docs: DataFrame, most: int = 2_000, least: int = 20, text_col: str = "text") -> list[FormatAutomaton]:
    """An automaton for each kind with at least ``least`` labelled values, fitted on at most
    ``most`` of them."""
    return [FormatAutomaton(values) for values in labelled(docs, most, text_col).values() if len(values) >= least]


def secret_spans(text: str, formats: list[FormatAutomaton]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start; learned ones have the kind ``format``.

    Parts of a run are scored up to ``LONGEST`` characters, the longest that formats are
    learned from.
    """
    tokens = list(_TOKEN.finditer(text))
    spans = [(start, end, kind) for start, end, kind, _ in rule_spans(text, tokens)]
    ruled = list(spans)
    for token in tokens if formats else ():
        if not _MIXED.match(token[0]):
            continue
        near = [(start, end) for start, end, _ in ruled if start < token.end() and end > token.start()]
        if not near and any(f.accepts(token[0]) for f in formats):
            spans.append((*token.span(), "format"))
            continue
        # A credential may stand behind its name or inside a path.
        parts = [m.span() for m in _PART.finditer(text, *token.span())]
        done = token.start()
        for i, (start, _) in enumerate(parts):
            if start < done or token.end() - start < 16:
                continue
            free = {end for _, end in parts[i : i + LONGEST] if 16 <= end - start <= LONGEST and all(b <= start or a >= end for a, b in near)}
            end = max((f.accepted_end(text, start, free) for f in formats), default=-1) if free else -1
            if end > 0 and _MIXED.match(text[start:end]):
                spans.append((start, end, "format"))
                done = end
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def scan(docs: DataFrame, formats: list[FormatAutomaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col`` and ``spans`` (array of start, end, kind; code points, end
    exclusive).  A null or empty text has none; equal rows have equal spans."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in secret_spans(text, shared.value)] for text in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(spans, pa.list_(item))], names=[id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, spans array<struct<start: long, end: long, kind: string>>")


def redact(docs: DataFrame, mask: str = "[secret]", text_col: str = "text") -> DataFrame:
    """All rows and columns, with every secret in ``text_col`` replaced by ``mask``."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text_col=text_col))

    @F.pandas_udf("string")
    def masked(texts):  # unannotated: pandas is only needed in the workers
        out = []
        for text in texts:
            end, pieces = 0, []
            for start, stop, _ in secret_spans(text, shared.value) if text else ():
                if start >= end:
                    pieces += [text[end:start], mask]
                end = max(end, stop)
            out.append("".join([*pieces, text[end:]]) if pieces else text)
        return type(texts)(out, dtype=object)

    return docs.withColumn(text_col, masked(text_col))
