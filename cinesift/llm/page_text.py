"""The main text of web pages, by comparing each page with its neighbours on the site.

Pages of a host stand in the order of their URL paths.  Each page's lines are
aligned with those of the pages beside it by longest common subsequence, and
lines that they share belong to the template and go.  Markup checks the outcome:
where it says what is main text (``article``, ``main``), just that stays, as
neighbours may quote the same paragraph, and what it names otherwise (``nav``, a
class ``sidebar``) never stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import in_slices, quoted, stored

MAIN, OPEN, OTHER = "main", "open", "other"

#: Elements that never hold main text.
NO_TEXT = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea",
           "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
#: Words in a class, id or role that mark what is not main text.
NO_TEXT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "alert", "consent", "cookie", "cookies", "gdpr", "notice", "notices", "notification", "modal", "overlay", "popup",
    "breadcrumb", "breadcrumbs", "complementary", "contentinfo", "footer", "menu", "nav", "navbar", "navigation", "pagination", "sidebar", "toolbar",
    "comment", "comments", "disqus", "replies", "reply", "respond", "newsletter", "related", "share", "sharing", "social", "subscribe", "login", "search", "signup"}
#: Elements and names that are a page's header, but part of the text within an article.
HEADERS = {"header", "masthead"}
#: Elements that start and end a line of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
#: Elements whose end may be left out before the next of their kind.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class PageLines(HTMLParser):
    """Collects a page's lines of text, each with its place: MAIN, OPEN or OTHER."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.held: list[str] = []
        self.inside: list[list] = []  # elements that changed the place: name, place, open elements of that name within
        self.place = OPEN
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        if self.held:
            line = " ".join("".join(self.held).split())
            if line:
                self.lines.append((self.place, line))
            self.held = []

    def enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """The place of what an element holds."""
        if self.place == OTHER or tag in NO_TEXT:
            return OTHER
        given = {k: (v or "").lower() for k, v in attrs}
        if "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")):
            return OTHER
        names = {tag, *re.split(r"[^a-z0-9]+", " ".join(given.get(k, "") for k in ("class", "id", "role")))}
        if tag not in ("html", "body") and not names & {"has", "no", "with", "without"} and (
                names & NO_TEXT_NAMES or self.place != MAIN and names & HEADERS):
            return OTHER
        return MAIN if tag in ("article", "main") else self.place

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.held.append(" ")
        if tag in VOID:
            return
        if self.inside and self.inside[-1][0] in UNCLOSED and (tag == self.inside[-1][0] or self.inside[-1][0] == "p" and tag in BLOCKS):
            self.leave(len(self.inside) - 1)
        place = self.enter(tag, attrs)
        if place != self.place:
            if tag not in BLOCKS and self.held:  # what stands before an inline element keeps its own place
                self.end_line()
            self.inside.append([tag, place, 0])
            self.place = place
        elif tag not in UNCLOSED:
            for one in reversed(self.inside):
                if one[0] == tag:
                    one[2] += 1
                    break

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.inside) - 1, -1, -1):
            if self.inside[at][0] == tag:
                if self.inside[at][2]:
                    self.inside[at][2] -= 1
                else:
                    self.end_line()
                    self.leave(at)
                break

    def leave(self, at: int) -> None:
        del self.inside[at:]
        self.place = self.inside[-1][1] if self.inside else OPEN

    def handle_data(self, data: str) -> None:
        if self.place != OTHER:
            self.held.append(data)


def marked_lines(lines: list[tuple[str, str]]) -> tuple[list[str], bool]:
    """Lines of main text, or those that may be, and whether markup says that they are."""
    main = [line for place, line in lines if place == MAIN]
    return (main, True) if main else ([line for _, line in lines], False)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """``marked_lines`` of a page."""
    return marked_lines(PageLines(html or "").lines)


def line_hash(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def shared_lines(own: list, other: list) -> list[bool]:
    """Whether each line of ``own`` is in the longest common subsequence of both.

    Bits say where the subsequence grows along ``own``, a number for each line of
    ``other``.  Only some of these numbers are kept; those between are worked
    out again on the way back, so memory stays small for very long pages.
    """
    places: dict = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(own)) - 1

    def grow(bits: int, line) -> int:
        same = bits & places.get(line, 0)
        return (bits + same | bits - same) & full

    step = max(1, int(len(other) ** 0.5))
    kept, bits = [], full
    for j, line in enumerate(other):
        if j % step == 0:
            kept.append(bits)  # before line j
        bits = grow(bits, line)
    found = [False] * len(own)
    i, j, first, rows = len(own), len(other), len(other), []
    while i and j:
        if j - 1 < first:  # rows[k]: bits after line first + k - 1
            first = (j - 1) // step * step
            rows = [kept[first // step]]
            for line in other[first:j]:
                rows.append(grow(rows[-1], line))
        if rows[j - first] >> i - 1 & 1:
            i -= 1
        elif j > 1 and not rows[j - 1 - first] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found[i] = True
    return found


def own_lines(lines: list, *beside: list | None) -> list[bool]:
    """Whether each of ``lines`` is missing on a page beside it; all of them are its own if there is none."""
    shared = [shared_lines(lines, other) for other in beside if other is not None]
    return [not shared or not all(s[i] for s in shared) for i in range(len(lines))]


def address(url: str | None) -> tuple[str | None, str | None]:
    """Host and path of a URL; None if it has no host."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname, parts.path.rstrip("/")) if parts.hostname else (None, None)
    except ValueError:
        return None, None


def compare_neighbours(pages: DataFrame) -> DataFrame:
    """``host, copy_of, own`` of pages given as ``host, path, copy_of, lines``: which lines are missing on a page beside it.

    Copies count once.  Pages are sorted over the whole cluster, and each range
    compares its own; only its first and last page look beyond it.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None

        def compared(after: dict | None) -> dict:
            sides = [other["lines"] if other and other["host"] == page["host"] else None for other in (before, after)]
            if before and after:
                return {"host": page["host"], "copy_of": page["copy_of"], "own": own_lines(page["lines"], *sides)}
            return page | {"before": sides[0], "after": sides[1], "first": before is None, "last": after is None}

        for batch in batches:
            rows = []
            for following in batch.to_pylist():
                if page:
                    rows.append(compared(following))
                before, page = page, following
            yield pa.RecordBatch.from_pylist(rows, schema)
        if page:
            yield pa.RecordBatch.from_pylist([compared(None)], schema)

    @F.arrow_udf("array<boolean>")
    def differing(lines: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([own_lines(*row) for row in zip(lines.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True)], pa.list_(pa.bool_()))

    hashes = pa.list_(pa.int64())
    schema = pa.schema({"host": pa.string(), "copy_of": pa.binary(), "own": pa.list_(pa.bool_()), "range_no": pa.int32(), "first": pa.bool_(),
                        "last": pa.bool_(), "lines": hashes, "before": hashes, "after": hashes})
    order = ["host", "path", "copy_of"]
    distinct = pages.groupBy("host", "copy_of").agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
    ranges = (distinct.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("host", "copy_of", "lines", F.spark_partition_id().alias("range_no")))
    found = stored(ranges.mapInArrow(compare, "host string, copy_of binary, own array<boolean>, range_no int, first boolean, last boolean, "
                                              "lines array<bigint>, before array<bigint>, after array<bigint>"), "page-differences")

    def beyond(other: Column) -> Column:
        return F.when(other["host"] == F.col("host"), other["lines"])

    ends, page = Window.orderBy("range_no", "last"), F.struct("host", "lines")  # one or two rows a range
    ends_of_ranges = found.where("own is null").select(
        "host", "copy_of", "lines", F.when(F.col("first"), beyond(F.lag(page).over(ends))).otherwise(F.col("before")).alias("before"),
        F.when(F.col("last"), beyond(F.lead(page).over(ends))).otherwise(F.col("after")).alias("after"))
    return found.where("own is not null").select("host", "copy_of", "own").union(
        ends_of_ranges.select("host", "copy_of", differing("lines", "before", "after").alias("own")))


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """The main text of every row of ``pages``: ``key``, ``url``, ``text``, its lines joined by line feeds, and ``shared_lines``.

    ``shared_lines`` is how many lines the pages beside it have too, whether
    they are kept or not.  A null or empty page, or one without main text, has an
    empty text.  Pages of one host with the same lines count as one page, so
    copies don't delete each other; a page without a host, or alone on its host,
    shares nothing.  Repeated rows and keys come back as they are.
    """
    kinds = {"text": "string", "open_lines": "array<string>", "host": "string", "path": "string", "copy_of": "binary", "lines": "array<bigint>"}
    types = {"string": pa.string(), "array<string>": pa.list_(pa.string()), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}

    def parsed(wanted: list[str], given: list[str]) -> DataFrame:
        """A row for every page: columns of ``kinds`` after those of the table."""
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for part in in_slices(batch["html"]):
                    own = batch.slice(at, len(part))
                    at += len(part)
                    rows = []
                    for one, where in zip(part.to_pylist(), own["url"].to_pylist(), strict=True):
                        found = PageLines(one or "").lines
                        lines, sure = marked_lines(found)
                        host, path = address(where) if found else (None, None)
                        hashes = [line_hash(line) for _, line in found]
                        row = {"host": host, "path": path, "lines": hashes, "copy_of": blake2b(repr(hashes).encode(), digest_size=16).digest()}
                        whole = sure or host is None
                        rows.append(row | {"text": "\n".join(lines) if whole else None, "open_lines": None if whole else lines})
                    columns = [pa.array([r[c] for r in rows], types[kinds[c]]) for c in wanted]
                    yield pa.record_batch([*(own[c] for c in given), *columns], [*given, *wanted])

        made = StructType.fromDDL(", ".join(f"{c} {kinds[c]}" for c in wanted))
        return chosen.mapInArrow(read, StructType([*chosen.select(*given).schema, *made]))

    chosen = pages.select(F.col(quoted(key)).alias("key"), F.col(quoted(url)).alias("url"), F.col(quoted(html)).alias("html"))
    # Texts are many times larger than the hashes of their lines.  Parsing twice
    # keeps them out of the comparison, so they are shuffled once and not stored.
    own = compare_neighbours(parsed(["host", "path", "copy_of", "lines"], []).where("host is not null"))
    difference = F.array_join(F.filter("open_lines", lambda _, i: F.get("own", i)), "\n")
    return parsed(["text", "open_lines", "host", "copy_of"], ["key", "url"]).join(own, ["host", "copy_of"], "left").select(
        F.col("key").alias(key), F.col("url").alias(url), F.coalesce("text", difference).alias("text"),
        F.when(F.col("own").isNull(), 0).otherwise(F.size(F.filter("own", lambda own: ~own))).cast("bigint").alias("shared_lines"))
