"""Main text of web pages through wrappers inferred from pages of the same structure.

Pages of one host come from a few templates.  Pages with the same containers
form a group, and each group gets a *wrapper*, a regular expression without
alternatives over containers and their texts: the first page is the first
wrapper, and every further page is aligned with it.  Where texts differ, the
wrapper gets a slot; what only some pages have becomes optional, and what
repeats, such as a list of teasers, one repeated group.

The container that holds most of what the slots take up is the group's *content
element*.  Every page is then read in full, and the text inside that element is
its main text, but for adverts, comments and the like.

Wrappers cover all pages: tasks infer them for their own pages, and wrappers of
one group are aligned with each other.  They hold checksums instead of texts.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from difflib import SequenceMatcher
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.plans.sizing import bounded_broadcast
from dinewise.session import ensure_checkpoint_dir

#: Groups of pages up to which the table of content elements (about 80 bytes each) is broadcast.
BROADCAST_GROUPS = 50_000
#: Wrappers that a task holds before it passes them on.
HELD_WRAPPERS = 2000
#: The content element is the innermost one with this share of the slots' text.
CONTENT_SHARE = 0.8
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that lay out a page; all others but inline ones are blocks of text within them.
CONTAINERS = frozenset("article body div main section td".split())
BOILERPLATE = frozenset("head title nav header footer aside form dialog menu".split())
#: Words in an element's class, id or role that mark it as boilerplate wherever they stand.
MARKS = frozenset(
    "ad ads advert adverts advertisement comment comments cookie cookies consent disqus newsletter sponsor sponsored".split()
)
#: Words that do so alone, with each other or with words that only say what kind of box it is.
WEAK_MARKS = frozenset(
    "banner breadcrumb breadcrumbs footer header login menu modal nav navbar navigation notice popup promo related "
    "search share sharing sidebar social subscribe toolbar widget".split()
)
BOXES = frozenset(
    "area articles bar block bottom box buttons container form group icons inner item items left links list main page posts "
    "right section site slot stories top wrap wrapper".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|button|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.IGNORECASE)


@dataclass(frozen=True)
class Text:
    """A piece of a page's visible text: its containers, as a path, and how many of them come before a repeated one."""

    path: str
    single: int
    text: str


@dataclass(frozen=True)
class Item:
    """What a wrapper says about the text directly inside a container; ``checksum`` is None for a slot."""

    path: str
    single: int
    checksum: int | None
    size: int
    optional: bool = False
    repeated: bool = False


class _Element:
    """An open element."""

    def __init__(self, name: str, path: str, single: int, hidden: bool):
        self.name, self.path, self.single, self.hidden = name, path, single, hidden
        self._last, self._runs = "", {}

    def child(self, name: str, key: str) -> tuple[str, int]:
        """(path, single) of a container inside this one; neighbours with the same key share them, but for table cells."""
        again = key == self._last and name != "td"
        if not again:
            self._runs[key] = self._runs.get(key, 0) + 1
        self._last = key
        depth = self.path.count("/")
        return f"{self.path}/{key}:{self._runs[key]}", min(self.single, depth if again else self.single)


def marked(attributes: str, inside: bool) -> bool:
    """Whether a tag's class, id or role says that it is no main text; ``inside`` an article, headers are part of it."""
    for _, value in _ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = {word.rstrip("0123456789") for word in re.split(r"[_-]+", name)} - {""}
            if words & MARKS:
                return True
            weak = words & (WEAK_MARKS - {"header"} if inside else WEAK_MARKS)
            if weak and words <= WEAK_MARKS | BOXES:
                return True
    return False


def texts(page: str) -> Iterator[Text]:
    """The visible texts of a page in order, a space between blocks; end tags that are left out or astray are put right."""
    stack = [_Element("", "", 1 << 20, False)]
    for token in _TOKEN.finditer(page):
        top = stack[-1]
        if token["text"]:
            if not top.hidden:
                yield Text(top.path, top.single, html.unescape(token["text"]))
            continue
        if not token["name"]:
            continue
        name, inline = token["name"].lower(), token["name"].lower() in INLINE
        if not inline:
            yield Text(top.path, top.single, " ")
        if name in VOID:
            continue
        if token["end"]:
            places = [i for i, element in enumerate(stack) if element.name == name]
            if places:
                del stack[places[-1] :]
            continue
        inside = "/article" in top.path or "/main" in top.path
        hides = name not in ("html", "body", "article", "main") and marked(token["attributes"], inside)
        if inline and not hides and not top.hidden:
            continue
        if not inline and (top.name == "p" or (top.name == name and name in ("li", "td", "th", "tr", "dd", "dt", "option"))):
            stack.pop()
            top = stack[-1]
        hidden = top.hidden or hides or (name in BOILERPLATE and not (name == "header" and inside))
        path, single = top.path, top.single
        if name in CONTAINERS:
            kinds = [v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(token["attributes"]) if k.lower() == "class"]
            path, single = top.child(name, ".".join([name, *" ".join(kinds).replace("/", "").split()]))
        stack.append(_Element(name, path, single, hidden))


def _folded(items: Iterable[Item]) -> list[Item]:
    """The items with all those of one path made one repeated group, where the first of them was."""
    out: dict[str, Item] = {}
    for item in items:
        if item.path in out:
            first = out[item.path]
            item = replace(first, single=min(first.single, item.single), checksum=None, size=first.size + item.size, repeated=True)
        out[item.path] = item
    return list(out.values())


def items(page: str) -> list[Item]:
    """A page as a wrapper of its own."""
    out = []
    for (path, single), run in groupby(texts(page), key=lambda piece: (piece.path, piece.single)):
        text = " ".join("".join(piece.text for piece in run).split())
        if text:
            out.append(Item(path, single, zlib.crc32(text.encode("utf-8", "replace")), len(text)))
    return _folded(out)


def aligned(wrapper: list[Item], other: list[Item]) -> list[Item]:
    """The wrapper, generalised so that it covers the other one, or a page, as well."""
    paths = [[item.path for item in side] for side in (wrapper, other)]
    steps = [("equal", 0, len(wrapper), 0, len(other))] if paths[0] == paths[1] else SequenceMatcher(None, *paths, autojunk=False).get_opcodes()
    out: list[Item] = []
    for step, a, b, c, d in steps:
        if step == "equal":
            out += [
                Item(x.path, min(x.single, y.single), x.checksum if x.checksum == y.checksum else None, x.size + y.size,
                     x.optional or y.optional, x.repeated or y.repeated)
                for x, y in zip(wrapper[a:b], other[c:d], strict=True)
            ]
        else:
            out += [replace(x, optional=True) for x in [*wrapper[a:b], *other[c:d]]]
    return _folded(out)


def expression(wrapper: list[Item]) -> str:
    """A wrapper in writing: ``*`` for a slot, ``=`` for a fixed text, then ``?`` if optional and ``+`` if repeated."""
    return " ".join(f"<{x.path}>{'*' if x.checksum is None else '='}{'?' * x.optional}{'+' * x.repeated}" for x in wrapper)


def content_element(wrapper: list[Item]) -> str:
    """The path of the container that holds the main text; empty where none stands out.

    Slots count, or all texts where a wrapper has none.  A container that
    repeats holds only part of the text.  An article or main element around the
    innermost candidate goes before it.
    """
    slots = [x for x in wrapper if x.checksum is None] or wrapper
    held: dict[str, int] = {}
    single: dict[str, bool] = {}
    for item in slots:
        steps = item.path.split("/")
        for depth in range(1, len(steps) + 1):
            path = "/".join(steps[:depth])
            held[path] = held.get(path, 0) + item.size
            single[path] = single.get(path, True) and depth - 2 < item.single
    enough = CONTENT_SHARE * sum(x.size for x in slots)
    best = max((path for path in held if held[path] >= enough and single[path]), key=lambda path: path.count("/"), default="")
    steps = best.split("/")
    for depth, step in enumerate(steps, 1):
        if re.match(r"(article|main)\b", step):
            return "/".join(steps[:depth])
    return best


def main_text(page: str, element: str) -> str:
    """The text of a page inside the container with the path ``element``, without boilerplate.

    A page without text there is read whole.  White space becomes one space,
    also between blocks.
    """
    pieces = list(texts(page))
    own = [piece.text if f"{piece.path}/".startswith(f"{element}/") else " " for piece in pieces]
    return " ".join("".join(own).split()) or " ".join("".join(piece.text for piece in pieces).split())


def _wrappers(rows: DataFrame) -> DataFrame:
    """``host, structure, wrapper``: wrappers, written as JSON, that tasks infer from their pages; several for a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list[Item]] = {}

        def passed_on() -> pa.RecordBatch:
            keys = list(zip(*held, strict=True)) or [(), ()]
            written = [json.dumps([astuple(item) for item in wrapper]) for wrapper in held.values()]
            columns = [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int64()), pa.array(written, pa.string())]
            return pa.RecordBatch.from_arrays(columns, names=["host", "structure", "wrapper"])

        for batch in batches:
            for host, structure, page in zip(*(batch.column(c).to_pylist() for c in ("host", "structure", "html")), strict=True):
                key, own = (host, structure), items(page or "")
                held[key] = aligned(held[key], own) if key in held else own
            if len(held) > HELD_WRAPPERS:
                yield passed_on()
                held.clear()
        yield passed_on()

    return rows.select("host", "structure", "html").mapInArrow(run, "host string, structure long, wrapper string")


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text.  Pages without a host in their url
    count as one host.  Rows that repeat an id, and null ids, are read one by
    one.  Other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1)
    # Pages with the same containers and classes, whatever their number and order, share a wrapper.
    tag = r"""(?i)<((?:article|div|main|section|td)\b(?:[^>]*?\sclass\s*=\s*(?:"[^">]*|'[^'>]*|[^\s>]+))?)"""
    kept = r"""(?i)^(\w+).*?(?:\sclass\s*=\s*["']?([^"']*))?$"""
    kinds = F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(1)), lambda t: F.lower(F.regexp_replace(F.regexp_replace(t, kept, "$1.$2"), r"\d", "")))
    rows = pages.select("page_id", "url", "html", host.alias("host")).withColumn(
        "structure", F.coalesce(F.xxhash64(F.array_sort(F.array_distinct(kinds))), F.lit(0))
    )

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = ([Item(*item) for item in json.loads(wrapper)] for wrapper in sorted(group["wrapper"]))
        for other in others:
            first = aligned(first, other)
        return pd.DataFrame({"host": group["host"][:1], "structure": group["structure"][:1], "element": [content_element(first)]})

    elements = _wrappers(rows).groupBy("host", "structure").applyInPandas(learn, "host string, structure long, element string")
    elements = elements.checkpoint(eager=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = zip(batch.column("html").to_pylist(), batch.column("element").to_pylist(), strict=True)
            found = [main_text(page or "", element or "") for page, element in known]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return rows.join(bounded_broadcast(elements, BROADCAST_GROUPS), ["host", "structure"], "left").select(
        F.col("page_id").cast("long"), "url", "html", "element"
    ).mapInArrow(read, "page_id long, url string, text string, n_chars long")
