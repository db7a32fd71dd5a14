"""Find credentials in texts: fixed patterns, and strings that a primed compressor can't explain.

Near a word like ``secret``, any string may be a credential. Each candidate is compressed
by zstandard after a dictionary of common identifiers and the text around it: ordinary
words and names nearby cost a few bytes, random characters cost almost their length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from modelyard.llm.arrow_text import map_texts
from modelyard.llm.spans import apart_from, replace_spans

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Words beside which a string may be a credential, as they appear in lower case.
SENSITIVE = (b"passw", b"secret", b"token", b"key", b"credential", b"bearer", b"authorization", b"private")
CONTEXT = re.compile("(?ai:" + "|".join(w.decode() for w in SENSITIVE) + ")")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
#: How far after a sensitive word a candidate may begin, and how much text around it primes the compressor.
REACH, AROUND = 48, 1024
#: What may lie between the parts of one secret: a line break, dot or the like, not just spaces.
BETWEEN = re.compile(r"(?! +\Z)\W{0,%d}" % REACH)
_BREAK = r"""(?:\\+[nrt]|[\s"'`,;>#*|\\]|\+(?=\s))"""
#: A private key in text form: lines of base64 after the opening mark and its headers. A short
#: last line counts if the closing mark or the end of the text follows.
PRIVATE_KEY = re.compile(
    rf"-----BEGIN [A-Z0-9 ]{{0,30}}PRIVATE KEY(?: BLOCK)?-----(?:{_BREAK}++[A-Za-z-]{{1,40}}+: [^\n\\]{{0,200}}+){{0,9}}+{_BREAK}*+"
    rf"([A-Za-z0-9+/=]{{16,}}+(?:{_BREAK}++[A-Za-z0-9+/=]{{16,}}+)*+(?:(?:{_BREAK}++[A-Za-z0-9+/=]++){{1,2}}(?={_BREAK}*+(?:-----END|\Z)))?)"
)
#: A signed or encrypted web token, whose parts can be short or predictable.
WEB_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.(?:[A-Za-z0-9_-]*+\.){1,3}[A-Za-z0-9_-]++")
#: Marginal compressed bytes per character from which a candidate is reported.
NOVEL = 0.6

#: Names that are common in code and configuration.
IDENTIFIERS = b" ".join(
    w + s
    for w in b"""access account admin api application authorization aws azure base64 bearer certificate client
    cluster config configuration connection container credential credentials database default development
    encryption endpoint environment example gateway github google hostname identifier instance integration
    internal key localhost managed microsoft namespace oauth organization parameter passphrase password
    permission placeholder postgres private production project properties provider public redis refresh
    region registry repository request resource response role secret security server service session
    signature staging storage string subscription system template temporary token undefined update
    username value variable version webhook your""".split()
    for s in (b"", b"_id", b"_key", b"-name", b"_token", b"Manager", b"_secret", b"123", b"_url")
)


@lru_cache(1)
def _plain() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        level=3, dict_data=primed, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def marginal_bytes(candidate: str, around: str) -> int:
    """How many compressed bytes the candidate adds to the text around it."""
    size = _plain().compress
    before = around.encode()
    return len(size(before + b"\n" + candidate.encode())) - len(size(before + b"\n"))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then by kind.

    Fixed patterns: a value of 8 or more characters assigned to a name like ``token``, an
    access key id of 16 or more, and lower-case hexadecimal of 32 or more. ``novel`` is a
    string with letters and digits near a sensitive word that none of them covers, or the next
    part of such a secret. Private keys and web tokens are found by their form, as one.
    """
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    low = text.encode().lower()
    if any(word in low for word in SENSITIVE):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        found += _novel(text, found)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _novel(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    words = [m.end() for m in CONTEXT.finditer(text)]

    def is_near(a: int) -> bool:
        before = bisect_right(words, a)
        return before > 0 and a <= words[before - 1] + REACH

    is_free = apart_from((a, b) for _, a, b in known)
    whole = [m.span(1) for m in PRIVATE_KEY.finditer(text)] + [m.span() for m in WEB_TOKEN.finditer(text) if is_near(m.start())]
    out = [("novel", a, b) for a, b in whole if is_free(a, a + 1)]
    is_free = apart_from((a, b) for _, a, b in known + out)
    last = -1  # where the last secret near a sensitive word ends; its next part is as near
    for m in CANDIDATE.finditer(text):
        (a, b), value = m.span(), m[0]
        if not is_near(a) and (last < 0 or not BETWEEN.fullmatch(text, last, a)):
            continue
        if not is_free(a, b):
            last = b
            continue
        if not any(map(str.isalpha, value)) or not any(map(str.isdigit, value)):
            continue
        around = text[max(0, a - AROUND):a] + text[b:b + AROUND]
        if marginal_bytes(value, around) >= NOVEL * len(value):
            out.append(("novel", a, b))
            last = b
    return out


SPANS = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = ("doc_id",)) -> DataFrame:
    """``row`` (the kept columns) and ``secrets``, an array of kind, start and end in code
    points, for every row. Texts are searched whole; NULL and empty texts have none."""

    def start():
        def work(texts: pa.Array):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in texts]
            return [pa.array(spans, _ARROW)]

        return work

    return map_texts(docs, text, keep, [StructField("secrets", ArrayType(SPANS))], start)


def redacted_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``row`` (the kept columns) and ``redacted``, the text with a mark in place of every
    secret, for every row; overlapping secrets share one. A NULL text stays NULL."""

    def clean(t: str | None) -> str | None:
        return t and replace_spans(t, [(a, b, mark) for _, a, b in find_secrets(t)])

    def start():
        return lambda texts: [pa.array([clean(t.as_py()) for t in texts], pa.string())]

    return map_texts(docs, text, keep, [StructField("redacted", StringType())], start)


def listed(spans):
    """Column: spans as kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
