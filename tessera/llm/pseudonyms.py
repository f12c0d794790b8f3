"""Pseudonyms for personal data that keep each value's format.

Card and account numbers, phone numbers, social security numbers, network
addresses, dates and mail addresses are found by their form and validated
(check digits, calendar, ranges). A valid value is replaced by another valid
one of the same format: a keyed Feistel permutation of its digits and letters.
Equal values get equal pseudonyms in every document, however they are spaced,
and whoever has the key can restore them. Numbers that aren't valid stay.

Phone numbers are found with a leading plus, with an area code in brackets, in
the North American form 212-555-0100, and with a leading zero as 030 12345678,
020 7946 0958 or 01 23 45 67 89. Not found are numbers without any separator,
local ones without an area code, extensions, and national numbers in other
groups or without a leading zero, such as 612 34 56 78.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table

KEY_SETTING = "spark.tessera.pseudonymKey"
ROUNDS = 10
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049
"""Dates from 1900 to 2099 are permuted among each other."""

_NUMBERS = re.compile(r"""(?<!\d)(?<!\d\.)(?:
      (?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)
    | (?P<iso_date>\d{4}-\d\d-\d\d)
    | (?P<date>\d{1,2}(?P<mark>[./-])\d{1,2}(?P=mark)\d{4})
    | (?P<social>\d{3}-\d\d-\d{4})
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?\(\d{1,4}\)[ .-]?\d{2,4}[ .-]?\d{2,4} | \+\d{1,3}(?P<space>[ .-]?)\d{2,4}(?:(?P=space)\d{2,4}){1,4}(?!\.\d))
    | (?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7} | \d{4}[ -]\d{6}[ -]\d{5})
    | (?<!\d-)(?P<national>(?:1[ .-])?[2-9]\d\d(?P<cut>[ .-])[2-9]\d\d(?P=cut)\d{4}
        | 0[1-9]\d{0,3}[ /-](?:\d{5,8} | \d{3,4}[ -]\d{3,4}) | 0[1-9](?P<pair>[ .-])\d\d(?:(?P=pair)\d\d){3})(?![.-]\d)
    )(?!\d)""", re.VERBOSE)
_ACCOUNT = re.compile(r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_MAIL = re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64})@((?:[A-Za-z0-9-]{1,63}\.)+)([A-Za-z]{2,24})(?![A-Za-z0-9])")
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Permutation:
    """Keyed one-to-one mappings of numbers and texts within their format; ``undo`` gives the inverse."""

    def __init__(self, key: bytes, undo: bool = False):
        self.key, self.undo = key, undo

    def numbers(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """Map ``values``, each below its entry in ``sizes``, to others with the same bounds."""
        half = len(values) // 2
        sides = [_joined(values[:half], sizes[:half]), _joined(values[half:], sizes[half:])]
        bounds = [prod(sizes[:half]), prod(sizes[half:])]
        for turn in reversed(range(ROUNDS)) if self.undo else range(ROUNDS):
            side = turn % 2
            mixed = blake2b(f"{kind}:{bounds}:{turn}:{sides[1 - side]}".encode(), key=self.key).digest()
            step = int.from_bytes(mixed, "big") * (-1 if self.undo else 1)
            sides[side] = (sides[side] + step) % bounds[side]
        return _split(sides[0], sizes[:half]) + _split(sides[1], sizes[half:])

    def characters(self, kind: str, text: str) -> str:
        """Map the ASCII digits and letters of ``text`` to others of their class; the rest stays in place."""
        places = [(i, group) for i, char in enumerate(text) for group in _CLASSES if char in group]
        if not places:
            return text
        out = list(text)
        mapped = self.numbers(kind, [group.index(text[i]) for i, group in places], [len(group) for _, group in places])
        for (i, group), value in zip(places, mapped, strict=True):
            out[i] = group[value]
        return "".join(out)

    def until(self, kind: str, text: str, valid: Callable[[str], bool]) -> str:
        """Map a valid text to a valid text, passing over others on the way."""
        text = self.characters(kind, text)
        while not valid(text):
            text = self.characters(kind, text)
        return text


def _joined(values: list[int], sizes: list[int]) -> int:
    total = 0
    for value, size in zip(values, sizes, strict=True):
        total = total * size + value
    return total


def _split(total: int, sizes: list[int]) -> list[int]:
    values = []
    for size in reversed(sizes):
        total, value = divmod(total, size)
        values.append(value)
    return values[::-1]


def luhn_digit(digits: str) -> str:
    """Check digit that makes ``digits`` followed by it a valid card number."""
    total = sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(reversed(digits)))
    return str(-total % 10)


def account_check(country: str, number: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in number + country + '00')) % 97:02d}"


def _refill(form: str, characters: str) -> str:
    """``form`` with its digits and capitals replaced in order."""
    new = iter(characters)
    return "".join(next(new) if char.isalnum() else char for char in form)


def _valid_social(number: str) -> bool:
    return number[:3] not in ("000", "666") and number[0] != "9" and number[3:5] != "00" and number[5:] != "0000"


def _valid_national(number: str) -> bool:
    """Whether digits can be dialled in a country: area code and exchange from 200 on, or one zero and the area code."""
    if number[0] == "0":
        return number[1] != "0" and 9 <= len(number) <= 12
    number = number[1:] if len(number) == 11 and number[0] == "1" else number
    return len(number) == 10 and number[0] not in "01" and number[3] not in "01"


def _date(permutation: Permutation, year: int, month: int, day: int, from_day: int = 1) -> date | None:
    """Pseudonym of a date among those with a day of the month of ``from_day`` or later; None if there is no such date."""
    try:
        at = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= at < DAYS:
        return None
    while True:
        high, low = permutation.numbers("date", list(divmod(at, 271)), [271, 271])
        at = high * 271 + low
        if at < DAYS and (new := FIRST_DAY + timedelta(days=at)).day >= from_day:
            return new


def replace_number(permutation: Permutation, found: re.Match) -> str:
    """Pseudonym of one match of the number patterns, or the match itself if it isn't valid."""
    text = found[0]
    kind = next(name for name in ("address", "iso_date", "date", "social", "phone", "card", "national") if found[name])
    digits = re.sub(r"\D", "", text)
    if kind == "address":
        parts = [int(part) for part in text.split(".")]
        return ".".join(map(str, permutation.numbers(kind, parts, [256] * 4))) if max(parts) < 256 else text
    if kind == "iso_date":
        day = _date(permutation, *map(int, text.split("-")))
        return day.isoformat() if day else text
    if kind == "date":  # with dots the day is first; else the month, unless the calendar has no such month
        mark = found["mark"]
        first, second, year = map(int, text.split(mark))
        if mark == ".":
            day = _date(permutation, year, second, first)
        elif first > 12:
            day = _date(permutation, year, second, first, from_day=13)
        else:
            day = _date(permutation, year, first, second)
        return day.strftime(mark.join(["%d", "%m", "%Y"] if mark == "." or first > 12 else ["%m", "%d", "%Y"])) if day else text
    if kind == "social":
        return _refill(text, permutation.until(kind, digits, _valid_social)) if _valid_social(digits) else text
    if kind in ("phone", "national"):
        national = _valid_national(digits)
        if not (national if kind == "national" else 8 <= len(digits) <= 15):
            return text
        return _refill(text, digits[0] + permutation.until("phone", digits[1:], lambda rest: _valid_national(digits[0] + rest) == national))
    if luhn_digit(digits[:-1]) != digits[-1]:
        return text
    body = digits[0] + permutation.characters(kind, digits[1:-1])
    return _refill(text, body + luhn_digit(body))


def replace_account(permutation: Permutation, found: re.Match) -> str:
    """Pseudonym of a bank account number with right check digits; country and length stay."""
    text = found[0].replace(" ", "")
    country, check, number = text[:2], text[2:4], text[4:]
    if account_check(country, number) != check:
        return found[0]
    number = permutation.characters("account", number)
    return _refill(found[0], country + account_check(country, number) + number)


def replace_mail(permutation: Permutation, found: re.Match) -> str:
    """Pseudonym of a mail address: the host's name, then the name at that host; the top-level domain stays."""
    name, host, top = found.groups()
    new_host = permutation.characters("host", host)
    true_host = new_host if permutation.undo else host
    return f"{permutation.characters('name@' + true_host, name)}@{new_host}{top}"


def replace_personal_data(text: str, permutation: Permutation) -> tuple[str, int]:
    """``text`` with pseudonyms, and how many values were replaced."""
    changed = 0

    def by(replace: Callable[[Permutation, re.Match], str]) -> Callable[[re.Match], str]:
        def one(found: re.Match) -> str:
            nonlocal changed
            new = replace(permutation, found)
            changed += new != found[0]
            return new
        return one

    if "@" in text:
        text = _MAIL.sub(by(replace_mail), text)
    return _NUMBERS.sub(by(replace_number), _ACCOUNT.sub(by(replace_account), text)), changed


def pseudonymised(text: Column, key: bytes, undo: bool = False) -> Column:
    """Struct of the ``text`` with pseudonyms and the number ``n_replaced``; a null text stays null."""

    @F.arrow_udf("text string, n_replaced long")
    def replace(texts: pa.Array) -> pa.Array:
        permutation = Permutation(key, undo)
        done = [(None, 0) if text is None else replace_personal_data(text, permutation) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([text for text, _ in done], pa.string()),
                                           pa.array([n for _, n in done], pa.int64())], names=["text", "n_replaced"])

    return replace(text)


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms: ``doc_id, text, n_replaced``.

    The key is read from the session's ``spark.tessera.pseudonymKey``. Without
    one, a run makes its own and forgets it: values are linked within the run,
    and nobody can restore them.
    """
    setting = spark.conf.get(KEY_SETTING, None)
    key = blake2b(setting.encode()).digest() if setting else secrets.token_bytes(32)
    documents = read_table(spark, root, "documents")
    return documents.select("doc_id", pseudonymised(F.col("text"), key).alias("new")).select("doc_id", "new.*")
