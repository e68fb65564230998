"""Replace personal data by keyed surrogates of the same type and format.

A surrogate depends only on the key and the entity, so every mention of one entity in any
document gets the same one, without a table of entities.  Surrogates are a permutation of
all values of one shape (digits for digits, vowels for vowels, capitals for capitals), hence
two entities never share one.  Names are permuted within groups that no surrogate leaves:
listed given names of a gender and script, names with one family ending, and all others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from beatstar.llm.arrow import text_chunks

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): "Anna Maria Emma Julia Laura Sarah Sophie Clara Alice Elena Lucia Marta Carmen Isabel Ingrid Katrin Claire Camille Jane Mary Linda Susan Emily Helen María Ana Fatima Aisha Priya Mei Yuki".split(),
    ("latin", "m"): "John Peter Thomas Michael David Daniel Paul Lucas Martin Robert James William Henry George Pierre Louis Carlos Miguel Pablo Javier Hans Stefan Klaus Jürgen José Luis Mohammed Ahmed Omar Raj Wei Kenji".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия".split(),
    ("cyrillic", "m"): "Иван Алексей Дмитрий Сергей Андрей Михаил Николай Владимир Павел Олег".split(),
    ("greek", "f"): "Μαρία Ελένη Κατερίνα Σοφία Άννα Δήμητρα Γεωργία Ιωάννα".split(),
    ("greek", "m"): "Γιώργος Δημήτρης Νίκος Κώστας Γιάννης Παναγιώτης Βασίλης Χρήστος".split(),
}
# Forms of address, by gender ("" for both).
TITLES = {
    "": "Dr Prof Professor Доктор Профессор".split(),
    "f": "Mrs Ms Miss Frau Madame Mme Señora Sra Signora Госпожа Κυρία".split(),
    "m": "Mr Herr Monsieur Señor Sr Signor Господин Κύριος".split(),
}
# Phrases before one's own name.
INTRODUCTIONS = ["my name is", "mein Name ist", "je m'appelle", "me llamo", "меня зовут", "με λένε"]
# Letters that stand for each other in surrogates, by script: vowels, then consonants.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèäöüê", "аеиоуыэюя", "бвгдзклмнпрстфхш", "αεηιουω", "βγδζθκλμνξπρστφχ", "0123456789"]
_PLACES = {c: (a, i) for letters in ALPHABETS for a in (letters, letters.upper() if letters.upper() != letters else "") for i, c in enumerate(a)}
_FAMILY_ENDINGS = re.compile("(?:ова|ева|ина|ская|ов|ев|ин|ский|ου|ος|ης)$")

_LISTED = {name: group for group, names in GIVEN_NAMES.items() for name in names}
_NAME = re.compile(r" ([^\W\d_]+(?:-[^\W\d_]+)?)")
_CUES = [word for words in (*TITLES.values(), _LISTED) for word in words]
_PERSON = re.compile(rf"\b({'|'.join([*_CUES, *map(str.upper, _CUES)])}|(?i:{'|'.join(INTRODUCTIONS)}))\b\.?(?= )")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"(?<![\w.])(?!\d{4}-\d\d-\d\d)(?:\+|\()?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w])")
_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.\w)")
_IDENTITY = re.compile(r"[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}")
# Seven to nine digits are personal only in the groups of identity and phone numbers; two
# years are not.
_GROUPED = re.compile(
    r"(?<![\w.,-])(?:[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}|[0-9]{3}([ -])[0-9]{3}\2[0-9]{3}|[0-9]{2,3}([ -])[0-9]{2,3}\3[0-9]{2}\3[0-9]{2}"
    r"|[0-9]{3}([ -])[0-9]{2}\4[0-9]{3}|[0-9]{1,2}([ -])[0-9]{3}\5[0-9]{4}|[0-9]{3}-[0-9]{4}|[0-9]{2}-[0-9]{7}"
    r"|(?!(?:1[0-9]|20)[0-9]{2}[ -](?:1[0-9]|20)[0-9]{2})[0-9]{4}[ -][0-9]{4})(?![\w-]|[.,][0-9])"
)


def _pseudo_random(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest())


def _permuted(key: bytes, kind: str, digits: list[int], bases: list[int]) -> list[int]:
    """A keyed permutation of all digit strings with these bases that leaves none in place.

    A Feistel network, whose halves are added modulo their size, puts them into a secret order;
    each is replaced by the next in it.
    """
    half = len(digits) // 2

    def number(part: slice) -> tuple[int, int]:
        value, size = 0, 1
        for d, b in zip(digits[part], bases[part], strict=True):
            value, size = value * b + d, size * b
        return value, size

    (left, left_size), (right, right_size) = number(slice(half)), number(slice(half, None))

    def mix(turn: int, sign: int) -> None:
        nonlocal left, right
        if turn % 2:
            left = (left + sign * _pseudo_random(key, kind, tuple(bases), turn, right)) % left_size
        else:
            right = (right + sign * _pseudo_random(key, kind, tuple(bases), turn, left)) % right_size

    for turn in range(8):
        mix(turn, 1)
    left, right = divmod((left * right_size + right + 1) % (left_size * right_size), right_size)
    for turn in reversed(range(8)):
        mix(turn, -1)
    out = []
    for value, part in ((right, bases[half:]), (left, bases[:half])):
        for base in reversed(part):
            value, digit = divmod(value, base)
            out.append(digit)
    return out[::-1]


def same_shape(key: bytes, kind: str, text: str) -> str:
    """Replace letters by letters of their kind and digits by digits; keep all else."""
    places = [(i, *_PLACES[c]) for i, c in enumerate(text) if c in _PLACES]
    out = list(text)
    new = _permuted(key, kind, [p for _, _, p in places], [len(a) for _, a, _ in places])
    for (i, alphabet, _), digit in zip(places, new, strict=True):
        out[i] = alphabet[digit]
    return "".join(out)


def email_surrogate(key: bytes, address: str) -> str:
    """An address of the same form under the same top-level domain; case does not count."""
    name, dot, top = address.lower().rpartition(".")
    return same_shape(key, "email", name) + dot + top


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def number_surrogate(key: bytes, text: str) -> tuple[str, str]:
    """(kind, surrogate) of an IP address, card, identity or phone number, punctuation kept.

    A card keeps its first digit and passes the check-sum exactly if the original did.  A
    phone number keeps its country code; however it is punctuated, its digits map alike.
    """
    digits = re.sub("[^0-9]", "", text)
    if _IP.fullmatch(text):
        octets = [int(x) for x in text.split(".")]
        if max(octets) < 256:
            return "ip", ".".join(map(str, _permuted(key, "ip", octets, [256] * 4)))
    if len(digits) >= 13 and "+" not in text:
        body = digits[0] + same_shape(key, "card", digits[1:-1])
        check = (int(digits[-1]) - (-_luhn(digits[:-1]) % 10)) % 10
        kind, new = "card", body + str((-_luhn(body) + check) % 10)
    elif _IDENTITY.fullmatch(text):
        kind, new = "identity", same_shape(key, "identity", digits)
    else:
        code = len(re.match(r"\+?([0-9]{0,3})(?![0-9])|", text)[1] or "") if "+" in text else 0
        kind, new = "phone", digits[:code] + same_shape(key, "phone", digits[code:])
    fresh = iter(new)
    return kind, re.sub("[0-9]", lambda _: next(fresh), text)


@lru_cache(maxsize=64)
def _renamed(key: bytes, group: tuple[str, str]) -> dict[str, str]:
    """Each listed name of a group and the one that stands for it (never itself)."""
    names = sorted(GIVEN_NAMES[group], key=lambda name: _pseudo_random(key, "given", name))
    return dict(zip(names, [*names[1:], names[0]], strict=True))


def _family_ending(name: str) -> str:
    m = _FAMILY_ENDINGS.search(name)
    return m[0] if m and m.start() > 2 else ""


def name_surrogate(key: bytes, name: str) -> str:
    """A listed given name becomes another of its gender and script; any other name keeps
    its script, its capitals and an ending that tells gender.  A name in capitals gets the
    surrogate of the same name in small letters, in capitals."""
    if len(name) > 1 and name.isupper() and name.title().upper() == name:
        return name_surrogate(key, name.title()).upper()
    if name in _LISTED:
        return _renamed(key, _LISTED[name])[name]
    ending = _family_ending(name)
    new = name
    while True:
        new = same_shape(key, "name", new.removesuffix(ending)) + ending
        if new == name or (new not in _LISTED and _family_ending(new) == ending):  # others belong to another group
            return new


def entities(text: str, key: bytes) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, surrogate) of the personal data in a text, without overlaps.

    Persons are found by a form of address, an introduction or a listed given name before
    capitalised words; their names are then replaced wherever else the text has them.
    """
    found = []
    if "@" in text:
        found += [(*m.span(), "email", email_surrogate(key, m[0])) for m in _EMAIL.finditer(text)]
    addresses = [m for m in _IP.finditer(text) if max(map(int, m[0].split("."))) < 256]
    found += [(*m.span(), *number_surrogate(key, m[0])) for m in addresses]
    rest = text
    if addresses:  # their digits belong to no other number
        ends = [0, *(at for m in addresses for at in m.span()), len(text)]
        rest = "".join(text[a:b] if i % 2 == 0 else "_" * (b - a) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)))
    for m in _NUMBER.finditer(rest):
        whole = sum(c.isdigit() for c in m[0]) >= 10 or m[0][0] in "+("
        found += [(*n.span(), *number_surrogate(key, n[0])) for n in ([m] if whole else _GROUPED.finditer(rest, *m.span()))]
    names: set[str] = set()
    for m in _PERSON.finditer(text):
        words, end = [], m.end()
        in_capitals = m[1].isupper()
        while len(words) < 3 and (word := _NAME.match(text, end)) and (word[1].isupper() if in_capitals else word[1][0].isupper()):
            words.append(word[1])
            end = word.end()
        if words:
            names.update([m[1], *words] if m[1] in _LISTED or m[1].title() in _LISTED else words)
    if names:
        mention = re.compile(rf"\b(?:{'|'.join(sorted(map(re.escape, names), key=len, reverse=True))})\b")
        found += [(*m.span(), "name", name_surrogate(key, m[0])) for m in mention.finditer(text)]
    out: list[tuple[int, int, str, str]] = []
    for entity in sorted(found):
        if not out or entity[0] >= out[-1][1]:
            out.append(entity)
    return out


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``text`` with surrogates, and ``entities`` (kind, start and end
    in the original, code points).  A null text reads as empty; equal rows give equal rows."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            replaced, listed = [], []
            for text in texts:
                end, parts, spans = 0, [], entities(text, key)
                for start, stop, _, surrogate in spans:
                    parts += [text[end:start], surrogate]
                    end = stop
                replaced.append("".join([*parts, text[end:]]))
                listed.append([{"kind": kind, "start": a, "end": b} for a, b, kind, _ in spans])
            yield pa.RecordBatch.from_arrays([ids, pa.array(replaced, pa.string()), pa.array(listed, pa.list_(item))], names=[id_col, "text", "entities"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, text string, entities array<struct<kind: string, start: long, end: long>>")
