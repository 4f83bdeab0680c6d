"""Replacement of personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.quality import STOP_WORDS
from quarry.session import read_table

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(
    r"(?<![\w.+-])(?:(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3})"
    r"|(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.\d))"
    r"|(?P<card>\d{4}(?:[ -]?\d{4}){3})"
    r"|(?P<national>\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}))(?!\w)"
)
CREDENTIAL = re.compile(r"(?i:token|secret|password|api_?key)\s{0,3}[=:]\s{0,3}[\"']?(?P<credential>[\w+/-]{16,})")
HEXADECIMAL = re.compile("[0-9a-f]+")

#: Common given names by gender and script; surrogates come from the same list.
GIVEN_NAMES = (
    "Anna Maria Laura Julia Sophie Emma Clara Elena Lucia Marta Alice Nora Ingrid Carmen Helen Sarah".split(),
    "Thomas Peter Martin Daniel Paul Lucas Simon David Carlos Andreas Pierre Robert Michael James Hugo Oscar".split(),
    "Анна Мария Ольга Елена Ирина Наталья Татьяна Светлана".split(),
    "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил".split(),
)
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Señor Señora".split()
NAME_LISTS = {name.lower(): [x.lower() for x in names] for names in GIVEN_NAMES for name in names}
NAME_WORD = r"[^\W\d_a-zа-я][^\W\d_]+"
NAME = re.compile(
    rf"(?<!\w)(?:(?:{'|'.join(TITLES)})\.? (?P<titled>{NAME_WORD}(?: {NAME_WORD})?)"
    rf"|(?P<given>(?:{'|'.join(n for names in GIVEN_NAMES for n in names)})(?: {NAME_WORD})?))(?!\w)"
)
#: After one of these a capitalized word is a thing, not the person of that name.
ARTICLES = "the a an this that der die das den dem des ein eine einen einem le la les un une el los las una".split()
WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
NAME_KINDS = ("titled", "given", "lone")


@functools.lru_cache(maxsize=4096)
def alphabet(letter: str) -> str:
    """Lower-case letters that may stand for one another: of one script and, in Latin, one sound."""
    for letters in ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz"):
        if letter in letters:
            return letters
    start = ord(letter) & ~15
    near = "".join(c for c in map(chr, range(start, start + 16)) if c.isalpha() and c.lower() == c)
    return near if letter in near else letter


class Surrogates:
    """Keyed one-to-one replacements.

    Entities of one shape are permuted among themselves, along one keyed cycle
    through all of them. So equal entities get equal surrogates wherever they
    occur, different ones get different surrogates, none keeps its value, and
    no table of entities has to be gathered or shared.
    """

    def __init__(self, key: bytes):
        self.key = key
        self.word = functools.lru_cache(maxsize=100_000)(self.word)

    def _mix(self, turn: int, half: int, size: int, label: str) -> int:
        text = f"{turn}/{half}/{size}/{label}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key).digest(), "big") % size

    def next_on_cycle(self, digits: list[int], sizes: list[int], label: str) -> list[int]:
        """The follower of mixed-radix ``digits``: scramble, add one, unscramble."""
        middle = len(sizes) // 2
        spans = math.prod(sizes[:middle]), math.prod(sizes[middle:])
        value = 0
        for digit, size in zip(digits, sizes):
            value = value * size + digit
        halves = list(divmod(value, spans[1]))
        for turn in range(6):
            halves[turn % 2] += self._mix(turn, halves[1 - turn % 2], spans[turn % 2], label)
            halves[turn % 2] %= spans[turn % 2]
        halves = list(divmod((halves[0] * spans[1] + halves[1] + 1) % (spans[0] * spans[1]), spans[1]))
        for turn in reversed(range(6)):
            halves[turn % 2] -= self._mix(turn, halves[1 - turn % 2], spans[turn % 2], label)
            halves[turn % 2] %= spans[turn % 2]
        value, found = halves[0] * spans[1] + halves[1], []
        for size in reversed(sizes):
            value, digit = divmod(value, size)
            found.append(digit)
        return found[::-1]

    def word(self, text: str, label: str) -> str:
        """Letters and digits of a lower-case text replaced within their alphabets."""
        letters = [alphabet(c) for c in text]
        places = [i for i, own in enumerate(letters) if len(own) > 1]
        if not places:
            return text
        digits = [letters[i].index(text[i]) for i in places]
        found = list(text)
        for i, digit in zip(places, self.next_on_cycle(digits, [len(letters[i]) for i in places], label)):
            found[i] = letters[i][digit]
        return "".join(found)

    def name(self, text: str) -> str:
        """A listed given name becomes another of its list; other names never become a listed one."""
        names = NAME_LISTS.get(text)
        if names:
            return names[self.next_on_cycle([names.index(text)], [len(names)], names[0])[0]]
        text = self.word(text, "name")
        while text in NAME_LISTS:  # collides with a given name's surrogate: go on along the cycle
            text = self.word(text, "name")
        return text

    def email(self, text: str) -> str:
        address, dot, ending = text.rpartition(".")
        return self.word(address, "email") + dot + ending

    def ip(self, text: str) -> str:
        return ".".join(map(str, self.next_on_cycle([int(x) for x in text.split(".")], [256] * 4, "ip")))

    def phone(self, text: str) -> str:
        """The first digit, of the country or area code, stays."""
        digits = re.sub(r"\D", "", text)
        return refill(text, digits[0] + self.word(digits[1:], "phone"))

    national = phone

    def card(self, text: str) -> str:
        """A valid check digit stays valid, a wrong one stays wrong by as much."""
        digits = re.sub(r"\D", "", text)
        body = self.word(digits[:-1], "card")
        last = (int(digits[-1]) - check_digit(digits[:-1]) + check_digit(body)) % 10
        return refill(text, f"{body}{last}")

    def credential(self, text: str) -> str:
        """Hexadecimal keys stay hexadecimal, others do not become so."""
        if HEXADECIMAL.fullmatch(text):
            digits = [int(c, 16) for c in text]
            return "".join(f"{d:x}" for d in self.next_on_cycle(digits, [16] * len(digits), "hexadecimal"))
        text = self.word(text, "credential")
        while HEXADECIMAL.fullmatch(text):
            text = self.word(text, "credential")
        return text

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of one mention, in the mention's own layout and case."""
        if kind in NAME_KINDS:
            return " ".join(recase(word, self.name(word.lower())) for word in text.split(" "))
        make: Callable[[str], str] = getattr(self, kind)
        return recase(text, make(text.lower()))


def check_digit(digits: str) -> int:
    """The Luhn check digit of a card number without its last digit."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def refill(layout: str, digits: str) -> str:
    """``layout`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), layout)


def recase(model: str, text: str) -> str:
    """``text`` with capitals where ``model`` has them, or as its first letter has if lengths differ."""
    if model.islower() or model.isupper():
        return text if model.islower() else text.upper()
    if len(model) != len(text):
        return text.capitalize()
    return "".join(b.upper() if a.isupper() and len(b.upper()) == 1 else b for a, b in zip(model, text))


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all mentions in a text, in order and without overlaps.

    Each word of a name found once counts wherever it stands alone in the text,
    but not after an article, and not if the text also writes it without
    capital, as it does with ordinary words. Stop words are no part of a name.
    """
    patterns = [CREDENTIAL, NUMBER, NAME]
    if "@" in text:
        patterns.insert(0, EMAIL)
    found = []
    for rank, pattern in enumerate(patterns):
        for match in pattern.finditer(text):
            kind = match.lastgroup or "email"
            start, stop = match.span(match.lastgroup or 0)
            if kind in NAME_KINDS:
                while start < stop and (last := text[start:stop].split(" ")[-1]).lower() in STOP_WORDS:
                    stop = max(stop - len(last) - 1, start)
            if start < stop:
                found.append((start, stop, rank, kind))
    names = {word for start, stop, _, kind in found if kind in NAME_KINDS for word in text[start:stop].split(" ")}
    if names:
        written = set(WORD.findall(text))
        names = {name for name in names if name.lower() not in written}
        lone = names | {name.upper() for name in names}
        before = ""
        for match in WORD.finditer(text):
            if match[0] in lone and before not in ARTICLES:
                found.append((*match.span(), len(patterns), "lone"))
            before = match[0].lower()
    kept, end = [], 0
    for start, stop, _, kind in sorted(found, key=lambda x: (x[0], x[2])):
        if start >= end:
            kept.append((start, stop, kind))
            end = stop
    return kept


def hide_entities(text: str, surrogates: Surrogates) -> str:
    """``text`` with every mention replaced."""
    parts, done = [], 0
    for start, stop, kind in entities(text):
        parts += [text[done:start], surrogates.replace(kind, text[start:stop])]
        done = stop
    return "".join([*parts, text[done:]]) if parts else text


def replace_personal_data(docs: DataFrame, key: str = "quarry") -> DataFrame:
    """``docs`` with surrogates for e-mail, IP and phone addresses, cards, credentials and names in ``text``.

    Surrogates depend on ``key`` and the entity alone: keep the key secret in
    production. All rows, other columns and texts without mentions stay as they
    are, null and empty texts included.
    """
    place = docs.columns.index("text")

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in batches:
            texts = [x and hide_entities(x, surrogates) for x in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(hide, docs.schema)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, data_dir, "documents"))
