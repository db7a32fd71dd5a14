"""Main text of web pages: markup tells most of it, and neighbouring pages tell the rest.

Each page becomes lines, one per block of text. Lines inside an article are kept and lines
inside menus, forms and the like are dropped. What stands outside both can be either, so
pages are paired with the nearest ones by URL path on the same host: the open lines of a
pair are aligned by their longest common subsequence, and those they share are the site's
template, not the page's text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.llm.arrow_text import quoted
from modelyard.llm.checkpoints import checkpointed
from modelyard.sources.lake import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*(?:\Z|>.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""",
    re.S | re.I,
)
END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9:-]*)")
INLINE = frozenset("a b em i span strong".split())
BLOCKS = frozenset(
    """address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
APART = frozenset("nav footer aside form button select dialog menu".split())
#: Names in class, id or role that mark something other than the page's own text.
NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies
    consent disclaimer disqus footer form header menu modal nav navbar navigation newsletter notice notices popup promo promoted
    related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
#: Those that mean the same as part of a longer class name, such as ``post-comments``, and their
#: elements. Others, as in ``related-work``, can name a chapter.
PARTS = frozenset(
    """ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments cookie cookies disqus
    newsletter popup promo promoted sidebar sponsor sponsored subscribe""".split()
)
CONTAINERS = frozenset("div section ul ol dl table figure details".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MARK = re.compile(r"""(?<![\w:-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"[ \t\n\r\f\v ]+")
#: A neighbour that shares more of the open text than this is a copy and shows no template.
COPY = 0.9


class Line(NamedTuple):
    text: str
    is_open: bool  # outside any article, so the neighbours decide


def _is_apart(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is marked as something other than the page's own text.

    Ids of headings are made from their words and say nothing. Inside an article, neither do
    those of other elements than plain ``div``, and only whole names count there: ``related``
    marks a list of links, ``related-work`` a chapter. In the class of a container, a few clear
    words count as part of a name, too. An article's header is part of it.
    """
    if tag in APART or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    marks = {kind.lower(): (a or b or c).lower() for kind, a, b, c in MARK.findall(attributes)}
    if tag in HEADINGS or in_article and (tag != "div" or "section" in marks.get("class", "").split()):
        marks.pop("id", None)
    if in_article:
        if tag in CONTAINERS and any(word in PARTS for word in re.split(r"[^a-z]+", marks.get("class", ""))):
            return True
        return any(name in NAMES and name != "header" for mark in marks.values() for name in mark.split())
    return any(word in NAMES for mark in marks.values() for word in re.split(r"[^a-z]+", mark))


def lines_of(html: str | None) -> list[Line]:
    """The lines of a page that aren't marked as something else, in page order.

    An element left open ends where an element around it ends. If everything that follows
    an unclosed menu or form would be lost, it ends at the next article. A tag cut off by the
    end of the page is no text.
    """
    out: list[Line] = []
    text: list[str] = []
    around: list[str] = []  # open elements
    opened: Counter[str] = Counter()  # how many of each
    apart: list[int] = []  # places in ``around`` of those set apart
    at = 0
    html = html or ""
    last_end: dict[str, int] | None = None

    def in_article() -> bool:
        return any(opened[t] for t in ARTICLE)

    def end_line() -> None:
        line = SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if line:
            out.append(Line(line, not in_article()))

    def close(place: int) -> None:
        """End the open elements from this place on."""
        opened.subtract(around[place:])
        del around[place:]
        while apart and apart[-1] >= place:
            apart.pop()

    for m in TOKEN.finditer(html):
        if not apart:
            text.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS and not apart:
            end_line()
        if m[2]:
            if tag not in VOID and opened[tag]:
                place = len(around) - 1
                while around[place] != tag:
                    place -= 1
                close(place)
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in ARTICLE and apart:
                if last_end is None:
                    last_end = {e[1].lower(): e.start() for e in END_TAG.finditer(html)}
                if last_end.get(around[apart[0]], -1) < at:
                    apart.clear()
            if tag in ("p", "li") and opened[tag]:  # these end where the next one begins
                place = len(around) - 1
                while place and around[place] in INLINE:
                    place -= 1
                if around[place] == tag:
                    close(place)
            if _is_apart(tag, m[4], in_article()):
                apart.append(len(around))
            around.append(tag)
            opened[tag] += 1
    if not apart:
        text.append(html[at:])
    end_line()
    return out


def _growth(own: Sequence[int], other: Sequence[int]) -> Iterator[int]:
    """After each line of ``own``, a number whose bit j is 0 where the longest common
    subsequence so far grows with line j of ``other``."""
    places: dict[int, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    row = full = (1 << len(other)) - 1
    for line in own:
        both = row & places.get(line, 0)
        row = (row + both | row - both) & full
        yield row


def _lengths(own: Sequence[int], other: Sequence[int]) -> np.ndarray:
    """The length of the longest common subsequence with each beginning of ``other``."""
    row = deque(_growth(own, other), maxlen=1)[0]
    bits = np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8)
    return np.concatenate(([0], np.cumsum(np.unpackbits(bits, bitorder="little")[:len(other)] == 0)))


def shared_lines(own: Sequence[int], other: Sequence[int], most: int = 1 << 26) -> list[int]:
    """Indexes in ``own`` of a longest common subsequence with ``other``. Pages with more than
    ``most`` pairs of lines are divided where their halves share most."""
    if not own or not other:
        return []
    if len(own) > 1 and len(own) * len(other) > most:
        half = len(own) // 2
        cut = int(np.argmax(_lengths(own[:half], other) + _lengths(own[half:][::-1], other[::-1])[::-1]))
        return shared_lines(own[:half], other[:cut], most) + [half + i for i in shared_lines(own[half:], other[cut:], most)]
    rows = list(_growth(own, other))
    out, i, j = [], len(own), len(other)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            out.append(i)
            j -= 1
    return out[::-1]


ADDRESS = re.compile(r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)")


def parsed_pages(pages: DataFrame, html: str, url: str, keep: Sequence[str]) -> DataFrame:
    """(id, kept, host, path, lines) of every page, written and read back: its number, the kept
    columns, its address, and its lines with ``open``, their place among the open ones."""
    packed = pages.select(F.struct(*[quoted(c) for c in keep]).alias("kept"), F.col(quoted(url)).alias("url"), F.col(quoted(html)).alias("html"))
    line = pa.struct([("text", pa.string()), ("open", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.column(2):
                places = count()
                found.append([{"text": x.text, "open": next(places) if x.is_open else None} for x in lines_of(page.as_py())])
            where = [ADDRESS.match(u or "") for u in batch.column(1).to_pylist()]
            columns = [pa.array([w and w[1].lower() for w in where], pa.string()), pa.array([w and w[2] for w in where], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(found, pa.list_(line))], names=["kept", "host", "path", "lines"])

    shape = StructType.fromDDL("host string, path string, lines array<struct<text: string, open: int>>")
    parsed = packed.mapInArrow(run, StructType([packed.schema["kept"], *shape.fields]))
    return stored(parsed.select(F.monotonically_increasing_id().alias("id"), "*"))


def comparable() -> Column:
    """Whether a page has open lines, and a host on which there can be neighbours."""
    return F.col("host").isNotNull() & F.exists("lines", lambda x: x["open"].isNotNull())


def _shared(own: dict, other: dict) -> list[int] | None:
    """Which open lines of a page another one shares; None if that is a copy, which shows no template."""
    if other["host"] != own["host"]:
        return []
    same = shared_lines(own["lines"], other["lines"])
    return same if sum(own["sizes"][i] for i in same) <= COPY * sum(own["sizes"]) else None


def _nearest(own: dict, others: Iterable[dict]) -> list[int]:
    """What the page shares with the first of ``others`` that is no copy of it."""
    return next((same for other in others if (same := _shared(own, other)) is not None), [])


def template_lines(parsed: DataFrame) -> DataFrame:
    """(id, template): for each page with template lines, their places among its open lines.

    Pages are sorted by host and path over all tasks, so that a large host is spread out. A page
    is compared with the nearest one before and after it that isn't a copy. Pages with the same
    lines count as one. The first and last page of every partition are passed on to the others,
    for pages whose neighbours lie there; nothing else leaves its task.
    """
    is_open = F.filter("lines", lambda x: x["open"].isNotNull())
    ordered = checkpointed(
        parsed.filter(comparable())
        .select("id", "host", "path", F.transform(is_open, lambda x: F.xxhash64(x["text"])).alias("lines"), F.transform(is_open, lambda x: F.length(x["text"]).cast("long")).alias("sizes"))
        .repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    )
    names = ordered.columns

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for last in rows_of(batches):
            first = first or last
        if last:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "last": k, **{c: r[c] for c in names[1:]}} for k, r in ((False, first), (True, last))])

    shape = "host string, path string, lines array<long>, sizes array<long>"
    edges = sorted((r.asDict() for r in ordered.mapInArrow(ends, f"part long, last boolean, {shape}").collect()), key=lambda r: (r["part"], r["last"]))
    sent = parsed.sparkSession.sparkContext.broadcast(edges)
    schema = pa.schema([("id", pa.int64()), ("template", pa.list_(pa.int32()))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        earlier = [r for r in reversed(sent.value) if r["part"] < part]
        later = [r for r in sent.value if r["part"] > part]
        # Pages that wait for the next one that is no copy of theirs: lines, ids, and what they share with those before.
        waiting: list[tuple[dict, list[int], list[int]]] = []

        def decided(following: Sequence[dict]) -> pa.RecordBatch:
            out = []
            for page, ids, before in waiting:
                places = sorted({*before, *_nearest(page, following)})
                out += [{"id": i, "template": places} for i in ids if places]
            return pa.RecordBatch.from_pylist(out, schema)

        for row in rows_of(batches):
            if waiting:
                last, ids, _ = waiting[-1]
                if (row["host"], row["lines"]) == (last["host"], last["lines"]):
                    ids.append(row["id"])
                    continue
                if _shared(last, row) is not None:
                    yield decided([row])
                    earlier, waiting = [last, *earlier[:1]], []
            waiting.append((row, [row["id"]], _nearest(row, earlier)))
        if waiting:
            yield decided(later)

    return ordered.mapInArrow(compare, "id long, template array<int>")


def main_text(pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The kept columns and ``text``, the page's own lines joined by line breaks, for every page.

    Character references are decoded and white space within a line is one space. NULL and
    empty pages have an empty text. A page without a host, or alone on it, keeps its open
    lines. Every row is a page of its own, whatever its key.
    """
    parsed = parsed_pages(pages, html, url, keep)
    none = F.array().cast("array<int>")
    # Only pages that were compared with others meet the result; the rest aren't shuffled.
    compared = parsed.filter(comparable()).join(template_lines(parsed), "id", "left").select("kept", "lines", F.coalesce("template", none).alias("template"))
    alone = parsed.filter(~comparable()).select("kept", "lines", none.alias("template"))
    own = F.filter("lines", lambda x: x["open"].isNull() | ~F.array_contains("template", x["open"]))
    return compared.union(alone).select(
        *[F.col(f"kept.{quoted(c)}") for c in keep], F.array_join(F.transform(own, lambda x: x["text"]), "\n").alias("text")
    )
