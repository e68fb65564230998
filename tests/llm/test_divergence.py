"""Source comparison against a plain count over small documents built here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from beatstar.llm import divergence


def plain(docs, least_docs, most):
    """All rows, from whole tables of shares."""
    held_by, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        held_by[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    rows = []
    for lang, docs_of in held_by.items():
        kept = [t for t, n in docs_of.items() if n >= least_docs]
        sources = [s for of, s in counts if of == lang]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        overall = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, own[s][t] - overall[t]) for t in kept if counts[lang, s][t] and own[s][t] > overall[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(items[:limit], 1)]
    return sorted(rows)


def test_audit_equals_a_plain_count(spark):
    rng = random.Random(11)
    words = [a + b for a in "abcdeÉé中ßxyz" for b in "abcdefghiĀ\x85"]
    docs = []
    for i in range(600):
        lang, source = rng.choice(["en", "en", "en", "de", None]), rng.choice(["s1", "s2", "ä", None])
        chosen = rng.choices(words, weights=[1 / (1 + (k * (3 if source == "s1" else 5)) % 97) for k in range(len(words))], k=rng.randint(0, 60))
        docs.append((i, rng.choice([" ", "-", "1"]).join(rng.choice([w, w.upper() if w.isascii() else w]) for w in chosen), lang, source, "x"))
    docs += [(600, None, "fr", "s1", ""), (601, "", "fr", "s2", ""), (602, "one two", "fr", None, ""), (602, "one two", "fr", None, ""), (None, "word", None, None, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, term string").repartition(4)
    found = divergence.audit(table, least_docs=10, most=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(docs, 10, 7)
    assert divergence.audit(table.limit(0)).count() == 0


def test_long_texts_and_full_counters_change_nothing(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE", 7)
    text = "Some words, MORE words; ünd überlanges" * 5
    assert sum(divergence._words(text.encode()), []) == re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())


def test_skyband_keeps_what_fewer_than_k_beat():
    rng = np.random.default_rng(2)
    count, overall = rng.integers(0, 40, 1_500), rng.integers(0, 40, 1_500)
    beaten = np.array([((count[:i] >= count[i]) & (overall[:i] <= overall[i])).sum() for i in range(len(count))])
    held = divergence.NOTHING
    for start in range(0, 1_500, 400):
        held = divergence.skyband(held, (count[start : start + 400], overall[start : start + 400], np.arange(start, min(start + 400, 1_500)).astype(object)), 5)
    assert held[2].tolist() == np.flatnonzero(beaten < 5).tolist()
