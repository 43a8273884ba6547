"""Main text of web pages, by inferring how each host builds its pages.

A page is read as a stream of block tags and text slots. The streams of a host
are aligned one by one into a wrapper, a regular expression without unions:
what occurs in a row becomes a repeated group, what only some pages have an
optional group, and text that differs between pages a free slot. Slots in menus,
adverts and the like are dropped by the blocks they stand in, and outside an
article also those whose text never changes from page to page. To tell these
from text that a single page has, the texts outside articles are kept by path,
each with two of the different pages that hold it.

Every task folds its pages into one wrapper a host, and wrappers are aligned
like pages, so no host's pages ever meet in one task.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh64_hexdigest

from .common import Workspace, map_rows, quoted

#: Tags that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = set("area base col embed hr input link meta param source track".split())
#: Tags, and words in class, id or role, of blocks that are not part of the main text.
SIDE_TAGS = set("head title nav footer aside form button label fieldset dialog menu header".split())
SIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer"
    " form header login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted"
    " related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that also count on a block around an article: it holds comments, or articles other than the page's own.
OTHERS = set("ad ads advert advertisement comment comments promo promoted related replies sponsor sponsored".split())
#: Ends of a name that say where a block is or what it is made of, and words of names that tell of another block.
_PLACES = set(
    "area bar block bottom box buttons container inner item items left links list outer panel posts right section slot top"
    " unit wrap wrapper".split()
)
_ELSEWHERE = {"has", "no", "with", "without"}
#: Tags that may stand in a head, whose end tag may be missing, and those that show a form to be around a whole page.
_IN_HEAD = set("base head html link meta title".split())
_PAGE_PARTS = set("article aside footer h1 header main nav".split())
_CLOSED_BY_NEXT = {"p": set(), "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
#: Attributes: names, and values in quotes or without them; elsewhere a quote is a character like others.
_ATTRIBUTES = r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|svg|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[!?/a-z][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
#: Streams of one host held before they are aligned; texts of a path beyond which it counts as changing.
_HELD = 64
_TEXTS = 64


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """The text blocks of a page, each with the path of the tags around it."""
    page, open_tags, parts, at = page or "", [], [], 0

    def text() -> Iterator[tuple[str, str]]:
        if found := " ".join("".join(parts).split()):
            if open_tags and open_tags[-1].partition(".")[0] == "head":
                open_tags.pop()
            yield ">".join(open_tags), found
        parts.clear()

    for match in _MARKUP.finditer(page):
        parts.append(html.unescape(page[at : match.start()]))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in INLINE:
            parts.append(" " if tag == "br" else "")
            continue
        yield from text()
        names = [label.partition(".")[0] for label in open_tags]
        if match["end"]:
            if tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if names and (names[-1] == "p" or names[-1] == "head" and tag not in _IN_HEAD):
            open_tags.pop()
            names.pop()
        if tag in _PAGE_PARTS and "form" in names:
            open_tags[:] = ["div" if name == "form" else label for name, label in zip(names, open_tags, strict=True)]
        for depth in range(len(names) - 1, -1, -1):
            if tag not in _CLOSED_BY_NEXT or names[depth] in _CLOSED_BY_NEXT[tag]:
                break
            if names[depth] == tag:
                del open_tags[depth:]
                break
        if tag not in VOID:
            open_tags.append(_label(tag, match["attributes"]))
    parts.append(html.unescape(page[at:]))
    yield from text()


def _label(tag: str, attributes: str) -> str:
    """A tag with the side words that its names end in, or else with some of its other words."""
    names = [_WORD.findall(name) for m in _NAMES.findall(attributes) for name in "".join(m).lower().split()]
    side = set()
    for words in names:
        last = next((word for word in reversed(words) if word not in _PLACES), None)
        if last in SIDE_WORDS and not _ELSEWHERE.intersection(words):
            side.add(last)
    return ".".join([tag, *(sorted(side) or sorted({w for words in names for w in words} - SIDE_WORDS)[:4])])


@lru_cache(1 << 16)
def is_side(path: str, around: frozenset[str] = frozenset(OTHERS)) -> bool:
    """Whether a block at this path is a menu, an advert or the like; an article's own header is not.

    The names of whole pages and articles tell nothing of the text in them, and
    of the names of blocks around an article only the words in ``around`` count.
    """
    labels = [label.split(".") for label in path.split(">")]
    article = max((depth for depth, (tag, *_) in enumerate(labels) if tag in ("article", "main")), default=-1)
    inside = False
    for depth, (tag, *words) in enumerate(labels):
        own_header = {"header"} if inside else set()
        if tag in SIDE_TAGS - own_header:
            return True
        if tag not in ("html", "body", "main", "article"):
            if (around if depth < article else SIDE_WORDS - own_header).intersection(words):
                return True
        inside |= tag in ("article", "main")
    return False


@lru_cache(1 << 16)
def in_article(path: str) -> bool:
    return any(label.partition(".")[0] in ("article", "main") for label in path.split(">"))


# A wrapper is a list of nodes (item, quantifier, text): the item is a slot's path or a list of
# nodes, the quantifier "", "?", "+" or "*", and the text is what a slot held on every page, or None.


def fold(nodes: list[tuple], one_page: bool = False) -> list[tuple]:
    """Turn runs of equal neighbours, single or in groups, into repeated groups.

    On ``one_page``, a repeated slot keeps a hash of all its texts, so that a menu
    that every page has counts as constant text.
    """
    for width in range(1, 5):
        out: list[tuple] = []
        for node in nodes:
            out.append(node)
            last, before = out[-width:], out[-2 * width : -width]
            if len(before) == width and [n[0] for n in last] == [n[0] for n in before]:
                del out[-2 * width :]
                if width == 1:
                    may_lack = all(n[1] in ("?", "*") for n in (*last, *before))
                    texts = xxh64_hexdigest(repr((before[0][2], node[2]))) if one_page else None
                    out.append((node[0], "*" if may_lack else "+", texts))
                else:
                    out.append((tuple(_general(a, b) for a, b in zip(before, last, strict=True)), "+", None))
            elif width > 1 and len(out) > width and out[-width - 1][0] == tuple((n[0], n[1], None) for n in last):
                del out[-width:]
        nodes = out
    return nodes


def _general(a: tuple, b: tuple) -> tuple:
    """A node that stands for both."""
    lacks = any(n[1] in ("?", "*") for n in (a, b))
    repeats = any(n[1] in ("+", "*") for n in (a, b))
    return a[0], {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[lacks, repeats], a[2] if a[2] == b[2] else None


def align(a: list[tuple], b: list[tuple]) -> list[tuple]:
    """The wrapper of everything that ``a`` or ``b`` stands for."""
    if [n[0] for n in a] == [n[0] for n in b]:
        return [_general(x, y) for x, y in zip(a, b, strict=True)]
    out: list[tuple] = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, [n[0] for n in a], [n[0] for n in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_general(x, y) for x, y in zip(a[a1:a2], b[b1:b2], strict=True)]
        else:
            out += [(n[0], {"": "?", "+": "*"}.get(n[1], n[1]), n[2]) for n in (*a[a1:a2], *b[b1:b2])]
    return fold(out)


def slots(wrapper: list[tuple]) -> Iterator[tuple[str, str | None]]:
    """The path and constant text of every slot."""
    for item, _, text in wrapper:
        if isinstance(item, str):
            yield item, text
        else:
            yield from slots(item)


def outside_texts(page: list[tuple[str, str]]) -> dict[str, dict[str, list[str]]]:
    """Of a page's blocks, given as paths and hashes of texts, those outside articles: path, text and the page's own hash."""
    main = [(path, text) for path, text in page if not is_side(path)]
    own = xxh64_hexdigest(repr(main))
    found: dict[str, dict[str, list[str]]] = {}
    for path, text in main:
        if not in_article(path):
            found.setdefault(path, {})[text] = [own]
    return found


def add_texts(known: dict[str, dict | None], more: dict[str, dict | None]) -> None:
    """Add texts by path to those known of a host; a path with very many has None."""
    for path, texts in more.items():
        held = known.setdefault(path, {})
        if held is None or texts is None:
            known[path] = None
            continue
        for text, pages in texts.items():
            held[text] = sorted({*held.get(text, ()), *pages})[:2]
        if len(held) > _TEXTS:
            known[path] = None


def main_slots(wrapper: list[tuple], texts: dict[str, dict | None]) -> list[str]:
    """Paths whose blocks belong to the main text."""
    chosen = [(path, text) for path, text in slots(wrapper) if not is_side(path)]
    free = {path for path, text in chosen if text is None}
    free |= {path for path, held in texts.items() if held is None or any(len(pages) < 2 for pages in held.values())}
    return sorted({path for path, _ in chosen if in_article(path) or path in free or not free})


def _frozen(nodes: list) -> list[tuple]:
    return [(item if isinstance(item, str) else tuple(_frozen(item)), kind, text) for item, kind, text in nodes]


class _Hosts:
    """Wrappers by host; streams that differ only in texts are merged at once."""

    def __init__(self):
        self.held: dict[str, dict[tuple, list[tuple]]] = {}
        self.texts: dict[str, dict[str, dict | None]] = {}

    def add(self, host: str, nodes: list[tuple], texts: dict[str, dict | None]) -> None:
        add_texts(self.texts.setdefault(host, {}), texts)
        streams = self.held.setdefault(host, {})
        key = tuple(n[0] for n in nodes)
        streams[key] = align(streams[key], nodes) if key in streams else nodes
        if len(streams) > _HELD:
            self.held[host] = {(): self.wrapper(host)}

    def wrapper(self, host: str) -> list[tuple]:
        first, *others = self.held[host].values()
        for other in others:
            first = align(first, other)
        return first


def _infer(pages: DataFrame, work: Workspace) -> DataFrame:
    """``host`` and its main ``slots``."""
    schema = StructType([StructField(name, StringType()) for name in ("host", "wrapper", "texts")])

    def from_pages(batches):
        hosts = _Hosts()
        for batch in batches:
            for row in batch.to_pylist():
                # Of a text only its hash is needed, to see whether it changes.
                page = [(path, xxh64_hexdigest(text)) for path, text in blocks(row["html"])]
                hosts.add(row["host"], fold([(path, "", text) for path, text in page], one_page=True), outside_texts(page))
        yield from _rows(hosts)

    def from_wrappers(batches):
        hosts = _Hosts()
        for batch in batches:
            for row in batch.to_pylist():
                hosts.add(row["host"], _frozen(json.loads(row["wrapper"])), json.loads(row["texts"]))
        yield from _rows(hosts)

    partial = work.stage(pages.select("host", "html").mapInArrow(from_pages, schema), "wrappers").distinct()
    # A host of very many pages has a wrapper from every task: align these in parts first.
    parts = partial.repartition("host", F.pmod(F.xxhash64("wrapper", "texts"), F.lit(32))).mapInArrow(from_wrappers, schema)
    whole = parts.repartition("host").mapInArrow(from_wrappers, schema)

    def choose(batch):
        return [(row["host"], main_slots(_frozen(json.loads(row["wrapper"])), json.loads(row["texts"]))) for row in batch]

    return work.stage(map_rows(whole, choose, "host string, slots array<string>"), "slots")


def _rows(hosts: _Hosts) -> Iterator[pa.RecordBatch]:
    names = list(hosts.held)
    if names:
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()),
                pa.array([json.dumps(hosts.wrapper(name)) for name in names], pa.string()),
                pa.array([json.dumps(hosts.texts[name]) for name in names], pa.string()),
            ],
            names=["host", "wrapper", "texts"],
        )


def main_text(page: str | None, chosen: set[str]) -> str:
    """The blocks of a page that stand in chosen slots, one a line; those of its article, if it has one.

    An article that is all the text of its page counts whatever the blocks around it are called.
    """
    every = list(blocks(page))
    found = [(path, text) for path, text in every if path in chosen]
    found = found or [(path, text) for path, text in every if in_article(path) and not is_side(path, frozenset())]
    article = [text for path, text in found if in_article(path)]
    return "\n".join(article or [text for _, text in found])


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url``, ``text`` and ``n_chars`` of every page.

    Null, empty and text-free pages have an empty text. Pages without a host in
    their URL count as one host. Repeated rows give repeated results; other
    columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.col(quoted(url_col)), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    read = pages.select(
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(url_col)).alias("url"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.col(quoted(html_col)).alias("html"),
    )
    known = _infer(read, Workspace(pages.sparkSession, "page-text"))
    schema = StructType(
        [
            pages.schema[id_col],
            StructField("url", StringType()),
            StructField("text", StringType()),
            StructField("n_chars", LongType()),
        ]
    )

    def extract(batch):
        sets: dict[tuple, set[str]] = {}
        for row in batch:
            key = tuple(row["slots"] or ())
            text = main_text(row["html"], sets.setdefault(key, set(key)))
            yield row["id"], row["url"], text, len(text)

    return map_rows(read.join(known, "host", "left").drop("host"), extract, schema)
