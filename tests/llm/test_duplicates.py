"""Duplicate and overlap operators against brute force over small made-up corpora."""

from __future__ import annotations

import random

import pytest

from beatstar.llm import decontaminate, jaccard_join, line_frequency, repeated_bytes

SCHEMA = "doc_id long, text string, source string, n_links string, words string"


def frame(spark, texts, source="host"):
    return spark.createDataFrame([(i, t, source, None, "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéfg") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120), prose(60)
    near = []
    for _ in range(40):
        changed = base.split()
        for _ in range(rng.randint(1, 6)):
            changed[rng.randrange(120)] = rng.choice(words)
        near.append(" ".join(changed))
    other = [prose(80) + " " + passage + " " + prose(rng.randint(0, 40)) for _ in range(20)]
    return [None, "", " \n", "one two", "one two", "ab" * 400, "a" * 350, *near, base, base, *other, *(prose(50) for _ in range(30))]


@pytest.mark.parametrize("many", [2, 4096])
def test_repeated_bytes(spark, corpus, monkeypatch, many):
    monkeypatch.setattr(repeated_bytes, "MANY_PHRASES", many)  # triggers with more phrases are searched by hashes
    seen, want = set(), {}
    for i, text in enumerate(corpus):
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        want[i] = bytes(b for at, b in enumerate(data) if at not in covered)
    rows = repeated_bytes.remove_repeats(frame(spark, corpus).repartition(5), shards=3).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == want
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept) for r in rows)


def test_rows_that_repeat_an_id_keep_their_text(spark):
    text = " ".join(map(str, range(100)))
    rows = repeated_bytes.remove_repeats(spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]


def test_jaccard_classes_and_links(spark, corpus, monkeypatch):
    sets = [jaccard_sets(t) for t in corpus]
    links = [{j for j in range(len(sets)) if j != i and s and sets[j] and len(s & sets[j]) >= 0.8 * len(s | sets[j]) - 1e-9} for i, s in enumerate(sets)]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(sets))]
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 2_000)  # the large class is dealt over several cells
    rows = jaccard_join.join(frame(spark, corpus)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (group[i], len(links[i])) for i in range(len(sets))}


def test_many_short_near_copies_are_dealt_over_cells(spark, monkeypatch):
    base, n = " ".join(f"w{k}" for k in range(24)), 6_000
    cells = []

    def verify(candidates, threshold, original=jaccard_join.verify):
        cells.extend(r["count"] for r in candidates.groupBy("cell").count().collect())
        return original(candidates, threshold)

    monkeypatch.setattr(jaccard_join, "verify", verify)
    rows = jaccard_join.join(frame(spark, [f"{base} end{i}" for i in range(n)])).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, n - 1)}
    assert max(cells) < 5_000


def test_rows_without_an_id_join_their_class(spark):
    one, two = (" ".join(f"{w}{k}" for k in range(40)) for w in "ab")
    rows = [(None, one), (4, one), (3, one), (7, f"{one} end"), (None, f"{one} other"), (None, two), (None, two), (None, f"{two} end"), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.class_id, r.text_id, r.n_links) for r in jaccard_join.join(docs).collect()]
    want = [(None, 3, 3, 4), (4, 3, 3, 4), (3, 3, 3, 4), (7, 3, 7, 4), (None, 3, None, 4), *[(None, None, None, 2)] * 3, (9, 9, 9, 0)]
    assert sorted(found, key=str) == sorted(want, key=str)
    kept = [(r.doc_id, r.text[:1]) for r in jaccard_join.first_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(3, "a"), (9, ""), (None, "b")]


def jaccard_sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_band_choice_reaches_the_recall():
    bands, rows = jaccard_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 160
    with pytest.raises(ValueError):
        jaccard_join.choose_bands(0.1, 0.999, hashes=20)


def test_benchmark_items_are_found_whole(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("klmnop") for _ in range(5)) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [f"{prose(rng.randint(5, 40))}. {prose(rng.randint(1, 8))}." for _ in range(30)]
    docs = [f"{prose(rng.randint(0, 300))} {items[i % 30]} {prose(rng.randint(0, 90))}" if i < 60 else prose(200) for i in range(90)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id int, text string")
    found = decontaminate.leaks(frame(spark, [*docs, None, ""]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 30) for i in range(60)}
    assert decontaminate.without_leaks(frame(spark, docs), benchmark).count() == 30
    assert decontaminate.leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_shared_lines_are_cut_but_copies_stay(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    notice = "All rights of this made up notice are reserved by nobody"
    pages = [f"{own(i)}\n{notice.upper() if i % 2 else notice}" for i in range(30)]
    copied = "\n".join(own(f"c{k}") for k in range(3))
    emptied = [notice + "\n" + "tiny rest"]
    texts = [*pages, *[copied] * 30, *emptied, None, ""]
    judged = {r.doc_id: r for r in line_frequency.judge(frame(spark, texts), max_docs=10).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {60, 61, 62}
    cleaned = {r.doc_id: r.text for r in line_frequency.clean(frame(spark, texts), max_docs=10).collect()}
    assert cleaned == {**{i: own(i) for i in range(30)}, **{i: copied for i in range(30, 60)}}


def test_boilerplate_of_several_lines_is_cut(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    menu, footer, notice = "Home News Contact", "Made up footer of a test page", "Printed by nobody"
    pages = [f"{menu}\n{own(i)}\n{footer}\n{notice}" for i in range(30)]
    copied = "\n".join(own(f"c{k}") for k in range(3))
    near = [f"{copied} end{i}" for i in range(30)]
    cleaned = {r.doc_id: r.text for r in line_frequency.clean(frame(spark, [*pages, *near]), max_docs=10).collect()}
    assert cleaned == {**{i: own(i) for i in range(30)}, **{30 + i: text for i, text in enumerate(near)}}


def test_each_row_gets_its_own_verdict(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    notice = "All rights of this made up notice are reserved by nobody"
    rows = [(i, f"{own(i)}\n{notice}") for i in range(20)]
    rows += [(None, f"{own(20)}\n{notice}"), (None, own(21)), (None, "short"), (5, own(22)), (5, "short"), (3, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "host") for i, t in rows], "doc_id long, text string, source string")
    want = [(i, t.removesuffix(f"\n{notice}")) for i, t in rows if t != "short"]
    assert sorted(map(tuple, line_frequency.clean(docs, max_docs=10).select("doc_id", "text").collect()), key=str) == sorted(want, key=str)
    judged = [(r.doc_id, r.n_words, r.boilerplate_words, r.kept) for r in line_frequency.judge(docs, max_docs=10).collect()]
    assert sorted(judged, key=str) == sorted([(i, len(t.split()), 11 * (notice in t), t != "short") for i, t in rows], key=str)


@pytest.mark.parametrize("run", [repeated_bytes.remove_repeats, jaccard_join.join, line_frequency.judge])
def test_empty_table(spark, run):
    assert run(frame(spark, ["x"]).limit(0)).count() == 0
