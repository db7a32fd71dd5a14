"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A validated value is read as a number in the range of its format, permuted there by a
keyed Feistel network and written back the same way. The permutation is one-to-one: equal
values get equal pseudonyms in all documents, different values different ones, and the
holder of the key can undo it.
"""

from __future__ import annotations

import re
from datetime import date
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from modelyard.llm.arrow_text import map_texts
from modelyard.llm.spans import apart_from, replace_spans

ROUNDS = 8
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed one-to-one map of 0..size-1 to itself, one for each tweak.

    The value is split into two halves below ``side``; results beyond ``size`` are permuted
    again until one falls inside.
    """
    side = isqrt(size - 1) + 1
    rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)

    def mix(half: int, k: int) -> int:
        text = f"{tweak}|{k}|{half}".encode()
        return int.from_bytes(blake2b(text, key=key, digest_size=32).digest(), "big")

    while True:
        left, right = divmod(value, side)
        for k in rounds:
            if back:
                left, right = (right - mix(left, k)) % side, left
            else:
                left, right = right, (left + mix(right, k)) % side
        value = left * side + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, tweak: str, back: bool = False) -> str:
    """Permute the digits and ASCII letters of a text together; case, length and all other
    characters stay."""
    value, size, radices = 0, 1, []
    for c in text.lower():
        alphabet = DIGITS if c in DIGITS else LETTERS if c in LETTERS else ""
        radices.append(alphabet)
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    shape = "".join("9" if a is DIGITS else "a" if a else c for a, c in zip(radices, text))
    value = permute(value, size, key, f"{tweak}|{shape}", back) if size > 1 else value
    out = []
    for c, alphabet in zip(reversed(text), reversed(radices)):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            c = alphabet[at].upper() if c.isupper() else alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _card(m: re.Match, key: bytes, back: bool) -> str:
    """Card numbers keep a right check digit; other long numbers are permuted whole."""
    value = m[0]
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:
        # Stay among the numbers with a wrong check digit, so that both kinds can be undone.
        new = digits
        while True:
            new = permute_characters(new, key, "account", back)
            if luhn_digit(new[:-1]) != new[-1]:
                break
    else:
        new = permute_characters(digits[:-1], key, "card", back)
        new += luhn_digit(new)
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), value)


def _ip(m: re.Match, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255 or any(x != str(int(x)) for x in m[0].split(".")):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(m: re.Match, key: bytes, back: bool) -> str | None:
    """Dates from 1900 to 2099 move within that range; anything else is no date. Where the month
    can only stand first, as in 12/31/1999, it does so in the pseudonym, too."""
    a, b, c = re.split(r"\D", m[0])
    sign = m[0][len(a)]
    month_first = len(a) == 2 and int(b) > 12
    year, month, day = (a, b, c) if len(a) == 4 else (c, a, b) if month_first else (c, b, a)
    try:
        days = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= days <= LAST_DAY:
        return None
    while True:
        days = FIRST_DAY + permute(days - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back)
        moved = date.fromordinal(days)
        if not month_first or moved.day > 12:
            break
    return moved.strftime(f"%Y{sign}%m{sign}%d" if len(a) == 4 else f"%m{sign}%d{sign}%Y" if month_first else f"%d{sign}%m{sign}%Y")


def _phone(m: re.Match, key: bytes, back: bool) -> str:
    """The last ten digits are permuted together, so a number stays linked however it is written;
    the country code before them stays."""
    digits = re.sub(r"\D", "", m[0])
    code = max(0, len(digits) - 10)
    rest = iter(digits[:code] + permute_characters(digits[code:], key, "phone", back))
    return re.sub(r"\d", lambda _: next(rest), m[0])


def iban_check(account: str) -> str:
    """The two check digits of an IBAN, from the other characters with the country first."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account[2:] + account[:2] + '00')) % 97:02}"


def _iban(m: re.Match, key: bytes, back: bool) -> str | None:
    """Account numbers with right check digits get others with right ones; the country stays."""
    plain = m[0].replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_check(plain[:2] + plain[4:]) != plain[2:4]:
        return None
    account = permute_characters(plain[4:], key, f"iban{plain[:2]}", back)
    rest = iter(plain[:2] + iban_check(plain[:2] + account) + account)
    return re.sub("[^ ]", lambda _: next(rest), m[0])


def _characters(kind: str):
    return lambda m, key, back: permute_characters(m[0], key, kind, back)


def _email(m: re.Match, key: bytes, back: bool) -> str:
    """The name is permuted; the domain, which many people share, stays."""
    return permute_characters(m[1], key, "email", back) + m[2]


#: In this order: a stretch of text belongs to the first format that fits.
FORMATS = {
    "email": (r"(?<![\w.+-])([A-Za-z0-9][A-Za-z0-9._+-]{0,63})(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", _email),
    "iban": (r"(?<![\w-])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])", _iban),
    "date": (r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})(?![\w-])|(?<![\w.-])\d{4}-\d\d-\d\d(?=T\d\d:)", _date),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _ip),
    "social_security": (r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])", _characters("social_security")),
    "phone": (r"(?<![\w+])\+?\d{0,3}[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\w)|(?<![\w+-])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])", _phone),
    "number": (r"(?<![\w.-])\d{4}(?:([ -]?)\d{4})(?:\1\d{4})(?:\1\d{1,7})(?![\w-])|(?<![\w.-])\d{4}([ -])\d{6}\2\d{5}(?![\w-])|(?<![\w.-])\d{13,19}(?![\w-])", _card),
}
_COMPILED = [(name, re.compile(pattern, re.ASCII), change) for name, (pattern, change) in FORMATS.items()]
#: Every format holds one of these, so most texts need no further search.
_HINT = re.compile(r"@|\d[\d ()./-]{6}", re.ASCII)


def pseudonymise(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, int]:
    """The text with its personal values permuted, and their number. ``back`` undoes it."""
    if not text or not _HINT.search(text):
        return text, 0
    found: list[tuple[int, int, str]] = []
    for _, pattern, change in _COMPILED:
        is_free = apart_from((a, b) for a, b, _ in found)
        for m in pattern.finditer(text):
            if is_free(*m.span()):
                new = change(m, key, back)
                if new is not None:
                    found.append((*m.span(), new))
    return replace_spans(text, sorted(found)), len(found)


def pseudonymised(docs: DataFrame, key: bytes, text: str = "text", keep: tuple[str, ...] | None = ("doc_id",)) -> DataFrame:
    """``row`` (the kept columns), ``pseudonymous`` (the whole text, NULL if it was) and
    ``n_replaced`` for every row. Texts without personal values stay as they are."""

    def start():
        def work(texts: pa.Array):
            done = [pseudonymise(t.as_py(), key) for t in texts]
            return [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]

        return work

    return map_texts(docs, text, keep, [StructField("pseudonymous", StringType()), StructField("n_replaced", LongType())], start)
