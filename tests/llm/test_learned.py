"""Learned operators: the word model sums to one and beats single words; formats; surrogates."""

from __future__ import annotations

import random

import numpy as np

from beatstar.llm import kneser_ney, secret_scan, surrogates

KEY = b"test key"


def test_word_model(spark):
    rng = random.Random(4)
    follows = {w: rng.sample("abcdefghijklmnopqrst", 3) for w in "abcdefghijklmnopqrst"}

    def text():
        words = [rng.choice("abcdefghijklmnopqrst")]
        while len(words) < 30:
            words.append(rng.choice(follows[words[-1]]) if rng.random() < 0.9 else rng.choice("abcdefghijklmnopqrst"))
        return " ".join(words)

    train = spark.createDataFrame([(i, text(), 1) for i in range(300)] + [(300, None, 1), (301, "", 1)], "doc_id long, text string, score int")
    model = kneser_ney.train(train, shards=3)
    words = np.array([kneser_ney.word_hashes()[w.encode()] for w in [*"abcdefghijklmnopqrst", "unseen"]] + [kneser_ney.word_hashes()[kneser_ney.END]], np.uint64)
    for before in words[:-1]:
        pairs = np.stack([np.full(len(words), before), words], axis=1).ravel()
        assert abs(model.probabilities(pairs, np.arange(1, len(pairs), 2))[0].sum() - 1) < 1e-9
    held = spark.createDataFrame([(i, text()) for i in range(50)] + [(50, None)], "doc_id long, text string")
    rows = kneser_ney.score(held, model).collect()
    assert sum(r.score for r in rows) > 0.75 * sum(r.base_score for r in rows)
    assert {r.n_tokens for r in rows} == {31, 1} and {r.train_tokens for r in rows} == {300 * 31 + 2}


def test_learned_formats_find_what_rules_miss(spark):
    # all credentials here are made up for the test
    rng = random.Random(5)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"so then password={code(18)} was here" for _ in range(60)] + [f"AKIA{'ABCD2345' * 2} x", "password: ab", "secret: token: abcdef", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    formats = secret_scan.learn_formats(docs)
    assert formats
    bare = f"the value {code(9)}7a{code(7)} alone and anordinarylongword and 2024-01-01T00:00:00"
    assert [k for _, _, k in secret_scan.secret_spans(bare, formats)] == ["format"]
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan(docs, formats).collect()}
    assert spans[0] == ["assign"] and spans[60] == ["access"] and spans[61] == spans[62] == spans[63] == spans[64] == []
    assert secret_scan.redact(docs).where("doc_id = 0").first().text == "so then [secret] was here"
    assert secret_scan.learn_formats(docs.limit(0)) == []


def test_credentials_attached_to_a_name_or_path_are_found():
    # all credentials here are made up for the test
    rng = random.Random(6)
    code = lambda: "".join(rng.choice("ABCDEFGHabcdefgh0123456789") for _ in range(28)) + "x7=="
    formats = [secret_scan.FormatAutomaton([code() for _ in range(400)])]
    value = code()
    for text in (f"aws_secret_access_key={value}", f"client_key={value} next", f"see example.org/files/v1/{value}/list.html", f"client_key={value}/AKIA{'ABCD2345' * 2}"):
        found = [text[a:b] for a, b, kind in secret_scan.secret_spans(text, formats) if kind == "format"]
        assert found == [value]
    assert secret_scan.secret_spans("see example.org/files/2018/11/a-page-about-songs.html", formats) == []


def test_surrogates_are_distinct_consistent_and_alike(spark):
    # invented persons and numbers
    text = "Mrs. Anna Schmidt and John Miller: +1 (988) 555-2485, +1 988 555 2485, 42.144.35.254, anna.s@mail.example.com. Schmidt paid 4111 1111 1111 1111. Госпожа Иванова"
    found = {text[a:b]: new for a, b, _, new in surrogates.entities(text, KEY)}
    assert set(found) == {"Anna", "Schmidt", "John", "Miller", "+1 (988) 555-2485", "+1 988 555 2485", "42.144.35.254", "anna.s@mail.example.com", "4111 1111 1111 1111", "Иванова"}
    digits = lambda s: "".join(c for c in s if c.isdigit())
    assert digits(found["+1 (988) 555-2485"]) == digits(found["+1 988 555 2485"])
    assert found["Anna"] in surrogates.GIVEN_NAMES["latin", "f"] and found["Иванова"].endswith("ова")
    card = digits(found["4111 1111 1111 1111"])
    assert card[-1] == str(-surrogates._luhn(card[:-1]) % 10)
    assert found["anna.s@mail.example.com"].endswith(".com")
    all_short = {surrogates.same_shape(KEY, "x", f"{a}{b}{n:02d}") for a in "bcdf" for b in "aeiou" for n in range(100)}
    assert len(all_short) == 2_000
    rows = surrogates.replace_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "plain text 2018-11-01 12:30")], "doc_id long, text string"), KEY).collect()
    assert "Schmidt" not in rows[0].text and rows[1].text == "" and rows[2].text == "plain text 2018-11-01 12:30"


def test_no_two_names_share_a_surrogate():
    # invented names
    rng = random.Random(8)
    for vowels, consonants, endings in (("αεηιου", "βγδζθκλμν", ["", "ος", "ης", "ου"]), ("аеиоу", "бвгдзклмн", ["", "ов", "ова", "ин", "ский"]), ("aeiou", "bcdfghkln", [""])):
        names = {"".join(rng.choice(letters) for letters in (consonants, vowels) * rng.choice([1, 2])).title() + rng.choice(endings) for _ in range(6_000)}
        found = {name: surrogates.name_surrogate(KEY, name) for name in names}
        assert len(set(found.values())) == len(names)
        assert not any(new == name or new in surrogates._LISTED for name, new in found.items())
    assert surrogates.name_surrogate(KEY, "SMITH") == surrogates.name_surrogate(KEY, "Smith").upper()


def test_persons_are_found_by_what_stands_before_them():
    # invented persons
    text = "My name is Priya Raghunathan. Ask Wei Zhang, JOHN SMITH, José García or Dr. Müller. The Apache License"
    found = {text[a:b] for a, b, _, _ in surrogates.entities(text, KEY)}
    assert found == {"Priya", "Raghunathan", "Wei", "Zhang", "JOHN", "SMITH", "José", "García", "Müller"}


def test_texts_without_rows_or_with_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, entities int")
    assert surrogates.replace_personal_data(empty, KEY).collect() == []
    same = spark.createDataFrame([(1, "Mr Smith", 5), (1, "Mr Smith", 6), (None, "Mr Smith", 7)], "doc_id long, text string, entities int")
    assert len({r.text for r in surrogates.replace_personal_data(same, KEY).collect()}) == 1


def test_short_addresses_and_grouped_numbers_are_replaced():
    # invented numbers
    text = "Ping 10.0.0.1, 8.8.8.8 or 10.1.2.34 612 345 678. Id 123-45-6789, call 555-0123 or 12 34 56 78"
    found = {text[a:b]: kind for a, b, kind, _ in surrogates.entities(text, KEY)}
    assert found == {
        "10.0.0.1": "ip", "8.8.8.8": "ip", "10.1.2.34": "ip", "612 345 678": "phone", "123-45-6789": "identity", "555-0123": "phone", "12 34 56 78": "phone"
    }
    assert surrogates.entities("1990-2000, 12-05-2018, 2018-11-01, 1234567, 1,234,567 and 3.1415926", KEY) == []
