"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a row of text blocks, each with the path of elements around it. A host's wrapper is a regular
expression without unions over such paths, in which every element is a repeated group of optional children. Aligning
two pages unites their elements and keeps, for each element, the text that both have in it: text that never differs
belongs to the template, all other text is a slot. The order of alignment doesn't matter, so tasks align the pages they
read, and their results are aligned in a tree until each host has one wrapper of all its pages.

The wrapper tells where the article lies: inside ``article`` or ``main`` if the host uses them, else in the
deepest element with most of the slots' text. A page is aligned with its host's wrapper, and the article's blocks
are returned.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.session import ship_package

#: Tasks whose wrappers of a host are aligned at once, and elements and texts that a task holds before it passes them on.
FAN, HELD = 64, 1 << 18

BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements that are a piece of running text: alone they are never the template's.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre caption figcaption summary".split())
HIDDEN = frozenset("script style template noscript iframe svg object select textarea button title head".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements around the article, and class names or ids of such elements.
AROUND = frozenset("nav aside footer form dialog".split())
AROUND_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer
menu modal nav navbar newsletter notice popup promo related share sidebar social sponsored subscribe""".split())
#: Elements that hold the article, whatever their class says.
HOLDERS = frozenset("html body main article".split())
#: Elements that an opening tag of the same group ends.
SIBLINGS = [frozenset(g.split()) for g in ("li", "dt dd", "td th", "tr", "option")]

# Quotes enclose a value only right after its equals sign.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?<![^\s"'])(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def blocks(html: str) -> list[tuple[str, str]]:
    """(path, text) of every text block outside hidden elements, in page order.

    A path names the open block elements, with class names and ids that mark what surrounds an article.
    White space in a block becomes one space and character references are decoded.
    """
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []
    at = 0

    def flush() -> None:
        if text:
            joined = " ".join(unescape("".join(text)).split())
            text.clear()
            if joined:
                out.append(("/".join(step for _, step in stack), joined))

    def close(place: int) -> None:
        flush()
        del stack[place:]

    while found := _MARKUP.search(html, at):
        text.append(html[at:found.start()])
        at = found.end()
        ends, name, attributes = found.groups()
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN and not ends and name != "head" and not (name == "svg" and attributes.endswith("/")):
            flush()
            end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            names = [n for n, _ in stack]
            if ends:
                if name in names:
                    close(len(names) - 1 - names[::-1].index(name))
                else:
                    flush()
                continue
            flush()
            if "head" in names:
                # An element of the body ends the head, whose closing tag may be left out.
                close(names.index("head"))
                names = [n for n, _ in stack]
            if "p" in names:
                close(names.index("p"))
            for group in SIBLINGS:
                if name in group and stack and stack[-1][0] in group:
                    close(len(stack) - 1)
            if name not in VOID:
                stack.append((name, _step(name, attributes)))
    # A tag cut off at the end of the page is not text.
    text.append(re.sub(r"<[/a-zA-Z!][^<]*\Z", "", html[at:]))
    flush()
    return [b for b in out if "head" not in b[0].split("/")]


def _step(name: str, attributes: str) -> str:
    if not attributes or name in HOLDERS:
        return name
    names = {w for m in _NAMED.finditer(attributes) for w in m[1].strip("\"'").lower().split()}
    return ".".join([name, *sorted(AROUND_NAMES.intersection(names))])


def is_around(path: str, home: str = "") -> bool:
    """Whether a path leads, below ``home``, through a menu, footer, sidebar, form, notice, advert or comments.

    Elements that contain ``home`` don't count: a form or a column called sidebar may hold the whole page.
    """
    above = home.count("/") + 1 if home else 0
    inside = False
    for k, step in enumerate(path.split("/")):
        name, *names = step.split(".")
        if k >= above and (name in AROUND or names or (name == "header" and not inside)):
            return True
        inside = inside or name in ("article", "main")
    return False


def article_element(sizes: dict[str, int]) -> str:
    """The path of the element that holds the article, from the characters of text on each path.

    It is an ``article`` or ``main`` if there is one, else the deepest element with most of the text. Text in menus,
    forms, sidebars and the like counts only if there is no other: then one of them holds the whole page.
    """
    above = {path: _prefixes(path) for path in sizes}
    marked = {p for prefixes in above.values() for p in prefixes if p.rpartition("/")[2] in ("article", "main")}
    if marked := [p for p in marked if not is_around(p)] or list(marked):
        weight = dict.fromkeys(marked, 0)
        for path, prefixes in above.items():
            for p in prefixes:
                if p in weight and not is_around(path, p):
                    weight[p] += sizes[path]
        return max(marked, key=lambda p: (weight[p], len(p), p))
    free = {path: size for path, size in sizes.items() if not is_around(path)}
    if not free and sizes:
        # The outermost element of each path that is around something; the one with most text holds the page.
        held: dict[str, dict[str, int]] = {}
        for path, size in sizes.items():
            outer = next(p for p in above[path] if is_around(p))
            if not is_around(path, outer):
                held.setdefault(outer, {})[path] = size
        free = max(held.values(), key=lambda texts: sum(texts.values()), default={})
    weight = {}
    for path, size in free.items():
        for p in above[path]:
            weight[p] = weight.get(p, 0) + size
    # Paragraphs and the like are never a whole article.
    large = [p for p in weight if 2 * weight[p] > sum(free.values())
             and p.rpartition("/")[2].split(".")[0] in ("div", "section", "td", "body", "html", "form")]
    return max(large, key=len, default="")


def _prefixes(path: str) -> list[str]:
    steps = path.split("/")
    return ["/".join(steps[:k]) for k in range(1, len(steps) + 1)]


class Shared:
    """Elements of a host's pages by path: [pages, blocks and characters right in it, text that all those pages have in it].

    The text is kept as {step and hash: characters} of the blocks one step below the element.
    """

    def __init__(self, elements: dict[str, list] | None = None):
        self.elements = elements or {}

    @staticmethod
    def of_page(page: list[tuple[str, str]]) -> Shared:
        elements: dict[str, list] = {}
        for path, text in page:
            if path not in elements:
                for p in ["", *_prefixes(path)]:
                    elements.setdefault(p, [1, 0, 0, {}])
            elements[path][1] += 1
            elements[path][2] += len(text)
            above, _, step = path.rpartition("/")
            texts, key = elements[above][3], f"{step} {_hash(path, text)}"
            texts[key] = texts.get(key, 0) + len(text)
        return Shared(elements)

    def align(self, other: Shared) -> int:
        """Takes in the pages of ``other``; returns by how much this has grown."""
        grown = 0
        for path, theirs in other.elements.items():
            own = self.elements.get(path)
            if own is None:
                self.elements[path] = theirs
                grown += 1 + len(theirs[3])
            else:
                texts = {k: min(size, theirs[3][k]) for k, size in own[3].items() if k in theirs[3]}
                grown += len(texts) - len(own[3])
                own[:] = [*(a + b for a, b in zip(own[:3], theirs[:3])), texts]
        return grown

    def wrapper(self) -> Wrapper:
        """Where the article lies, and which text belongs to the template."""
        sizes = {path: e[2] for path, e in self.elements.items() if e[1]}
        slots, same = dict(sizes), []
        for above, (pages, _, _, texts) in self.elements.items():
            for key, size in texts.items() if pages > 1 else ():
                step, name = key.split(" ")
                path = f"{above}/{step}" if above else step
                same.append((path, name, pages))
                slots[path] -= pages * size
        slots = {path: size for path, size in slots.items() if size > 0}
        whole = any({"article", "main"}.intersection(path.split("/")) for path in sizes)
        if all(map(is_around, slots)):
            # Either copies of one article, or a form or the like that holds the whole page.
            whole = whole or sum(size for path, size in sizes.items() if not is_around(path)) >= sum(slots.values())
        home = article_element(sizes if whole else slots)
        return Wrapper(home, self._template(home, slots, same))

    def _template(self, home: str, slots: dict[str, int], same: list[tuple[str, str, int]]) -> list[str]:
        """Constant text of elements that hold nothing else and are on most pages.

        A constant heading or paragraph among the article's own is part of it. If more text is constant than not, the pages
        are copies or versions of one article, and all of it stays.
        """
        pages = self.elements[home][0] if any(_inside(path, home) for path in slots) else 0
        varied = {p for path in slots for p in _prefixes(path)}
        sizes = {path: e[2] for path, e in self.elements.items() if _inside(path, home)}
        if 2 * sum(size for path, size in slots.items() if path in sizes) <= sum(sizes.values()):
            return []

        def apart(path: str) -> bool:
            own = [p for p in _prefixes(path) if len(p) > len(home) and p.rpartition("/")[2].split(".")[0] not in TEXTUAL]
            return any(p not in varied for p in own) or (path == home and home not in slots)

        return sorted(name for path, name, n in same if 2 * n > pages and _inside(path, home) and apart(path))


class Wrapper:
    """The path of the element that holds the article, and hashes of the template's text in it."""

    def __init__(self, home: str | None = None, template: Iterable[str] = ()):
        self.home, self.template = home, frozenset(template)

    def extract(self, page: list[tuple[str, str]]) -> str:
        """The article's blocks joined by blank lines."""
        own = self
        if not any(_below(path, self.home) for path, _ in page):
            own = Shared.of_page(page).wrapper()  # built unlike the host's other pages
        return "\n\n".join(text for path, text in page
                           if _inside(path, own.home) and not (own.template and _hash(path, text) in own.template))


def _hash(path: str, text: str) -> str:
    return blake2b(f"{path}\n{text}".encode(), digest_size=8).hexdigest()


def _inside(path: str, home: str | None) -> bool:
    return _below(path, home) and not is_around(path, home or "")


def _below(path: str, home: str | None) -> bool:
    return home is not None and (home == "" or path == home or path.startswith(home + "/"))


def infer(pages: list[str]) -> Wrapper:
    """The wrapper of one host's pages."""
    shared = Shared()
    for html in pages:
        shared.align(Shared.of_page(blocks(html)))
    return shared.wrapper()


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages of a task, aligned by host."""
    part, held, hosts = TaskContext.get().partitionId(), 0, {}

    def packed() -> pa.RecordBatch:
        shared = [json.dumps(s.elements) for s in hosts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(hosts), pa.string()), pa.array([part] * len(hosts), pa.int64()),
                                           pa.array(shared, pa.string())], names=["host", "part", "shared"])

    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            held += hosts.setdefault(host, Shared()).align(Shared.of_page(blocks(html)))
            if held > HELD:
                yield packed()
                held, hosts = 0, {}
    yield packed()


def _unite(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Aligns the rows of a host, and the last time makes its wrapper."""
    def unite(group: pd.DataFrame) -> pd.DataFrame:
        whole = Shared()
        for text in group["shared"]:
            whole.align(Shared(json.loads(text)))
        wrapper = whole.wrapper() if last else None
        found = [wrapper.home, sorted(wrapper.template)] if wrapper else whole.elements
        return group[["host", "part"]].head(1).assign(shared=json.dumps(found))

    return unite


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all pages (host, html): no task reads more than its own pages or ``FAN`` tasks' results."""
    shared = stored(pages.select("host", "html").mapInArrow(_learn, "host string, part bigint, shared string"), "shared-text")
    most = shared.agg(F.max("part")).first()[0] or 0
    while True:
        last = most < FAN

        groups = shared.withColumn("part", F.expr(f"part div {FAN}")).groupBy("host", "part")
        shared = stored(groups.applyInPandas(_unite(last), shared.schema), "shared-text")
        if last:
            return shared.select("host", F.col("shared").alias("wrapper"))
        most //= FAN


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: (id, url, text), ``text`` being '' for pages without an article or with NULL html.

    Pages whose url is NULL or has no host share one wrapper. Each host's wrapper comes from all its
    pages. Other columns are not read.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        host.alias("host"))
    wrappers = host_wrappers(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, Wrapper] = {}
        for batch in batches:
            texts = []
            for html, packed in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if packed not in known:
                    known[packed] = Wrapper(*json.loads(packed)) if packed else Wrapper()
                texts.append(known[packed].extract(blocks(html)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    joined = rows.join(wrappers, "host", "left").select("id", "url", "html", "wrapper")
    fields = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return joined.mapInArrow(read, fields).withColumnRenamed("id", id_col)
