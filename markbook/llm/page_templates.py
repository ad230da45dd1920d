"""Main text of web pages by deducing the template of each host.

Elements and fixed texts are the tokens of a page.  Tokens that occur equally often
on every page of a host share an occurrence vector and form an equivalence class.
Classes that occur once per page are valid: the one on all pages is the outer frame of
the template, and those on at least half of the pages are nested in its slots.  Each
page is aligned with the ordered classes; what stands between their tokens fills the
slots.  Tags and class names only label the slots as article, menu, advert and the like.
"""

from __future__ import annotations

import bisect
import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.session import new_run_folder

# Comments, elements whose content is no text of the page, tags, and declarations.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>
    |<[!?/][^>]*>""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# On hosts with fewer pages, a text on all of them may well be a copied passage.
SHARED_PAGES = 10

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption figcaption".split())
MAIN = ("article", "main")
KEPT = frozenset(["html", "body", *MAIN])
# What an opening tag ends if it is the innermost open element: end tags that HTML lets a page omit.
_ROWS = ("td", "th", "tr")
ENDS = dict.fromkeys("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article main nav aside footer header form blockquote pre address figure fieldset details".split(), frozenset(["p"])) | {
    "li": frozenset(["p", "li"]),
    **dict.fromkeys(("dt", "dd"), frozenset(["p", "dt", "dd"])),
    **dict.fromkeys(("td", "th"), frozenset(["p", "td", "th"])),
    "tr": frozenset(["p", *_ROWS]),
    **dict.fromkeys(("thead", "tbody", "tfoot"), frozenset(["p", *_ROWS, "thead", "tbody", "tfoot"])),
}
LEFT_OUT = frozenset("nav footer aside form button dialog menu".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner sidebar menu nav navigation navbar footer masthead comment comments cookie cookies notice promo related share social "
    "breadcrumb breadcrumbs newsletter subscribe popup widget pagination disqus sponsored".split()
)


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as (kind, element, value): ``open`` with its class names, ``close`` and ``text``."""
    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            yield "text", "", page[at : match.start()]
        at = match.end()
        if match[3]:
            name = match[3].lower()
            if match[2]:
                yield "close", name, ""
            else:
                yield "open", name, " ".join(" ".join(groups).strip() for groups in _NAMES.findall(match[4])).lower() if "=" in match[4] else ""
    if at < len(page):
        yield "text", "", page[at:]


def _clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _text_token(value: str) -> str:
    """The token of a text, of bounded size; empty for white space."""
    text = _clean(value)
    if len(text) > 40:
        text = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).hexdigest()
    return text and f"text {text}"


def _left_out(name: str, names: str) -> bool:
    """Whether the element is no main text by its tag, or by a class name, id or role that is a listed word."""
    return name in LEFT_OUT or name not in KEPT and not LEFT_OUT_NAMES.isdisjoint(names.split())


def _compound(name: str, names: str) -> bool:
    """Whether a listed word is only a part of a name, as in ``widget-text``: what the host's pages share is left out there."""
    return bool(names) and name not in KEPT and not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def _token(kind: str, name: str, value: str) -> str:
    return _text_token(value) if kind == "text" else f"<{name} {value}>" if kind == "open" else ""


def deduce_templates(pages: DataFrame, folder: str) -> DataFrame:
    """``host``, its number of pages ``size`` and ``template``: the valid classes, those on most pages first.

    ``pages`` has host, page_id and html.  A token's occurrence vector over all pages of
    a host is summed up in a fixed number of bits, so a host of any size is counted in
    parallel.  Tokens with equal vectors are one class; it is valid if it occurs once per
    page and on at least half of the pages.  Its tokens are in the order they have on
    one page, that with the smallest hash of those that hold them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for host, page_id, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
                tokens = [token for token in (_token(*part) for part in _tokens(page)) if token]
                place = {token: at for at, token in enumerate(tokens)}
                for token, n in Counter(["page", *tokens]).items():
                    first = zlib.crc32(str(page_id).encode()) << 31 | place.get(token, 0)
                    row = found.setdefault((host, token), [0, 0, 0, first])
                    row[0] += 1
                    row[1] += n == 1
                    row[2] ^= hash((page_id or 0, n))
                    row[3] = min(row[3], first)
            rows = [(*key, *row) for key, row in found.items()]
            names = ["host", "token", "pages", "once", "vector", "first"]
            types = [pa.string()] * 2 + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 6, types)], names)

    counted = pages.select("host", "page_id", "html").mapInArrow(count, "host string, token string, pages long, once long, vector long, first long")
    counted = counted.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum("once").alias("once"), F.bit_xor("vector").alias("vector"), F.min("first").alias("first")
    )
    # Both uses below read this, so that no page is parsed for each.
    size = F.col("token") == "page"
    counted.where(size | (F.col("once") == F.col("pages")) & ((F.col("pages") > 1) | F.col("token").startswith("<"))).write.parquet(f"{folder}/tokens")
    tokens = pages.sparkSession.read.parquet(f"{folder}/tokens")
    sizes = tokens.where(size).select("host", F.col("pages").alias("size"))
    # A page has few tokens that half of all pages share, so a class here is small.
    shared = tokens.where(~size).join(sizes, "host").where("2 * pages >= size")
    classes = shared.groupBy("host", "vector", "pages").agg(F.sort_array(F.collect_list(F.struct("first", "token"))).alias("tokens"))
    template = F.sort_array(F.collect_list(F.struct("pages", F.col("tokens.token").alias("tokens"))), asc=False).alias("template")
    return sizes.join(classes.groupBy("host").agg(template), "host", "left")


def _in_order(places: list[int]) -> list[int]:
    """The longest ascending part of ``places``."""
    ends, last, before = [], [], {}
    for place in places:
        at = bisect.bisect_left(ends, place)
        before[place] = last[at - 1] if at else None
        ends[at : at + 1] = last[at : at + 1] = [place]
    chain, place = [], last[-1] if last else None
    while place is not None:
        chain.append(place)
        place = before[place]
    return chain[::-1]


def align(tokens: list[str], template: list[tuple[int, list[str]]]) -> dict[int, int]:
    """The places on a page that belong to its host's template, with the number of pages of their class.

    The first class is laid over the page in its order.  Each further one is nested: its
    tokens count in the order they have within one slot of the classes before it.
    Tokens in another order, or that occur again on this page, are content.
    """
    often = Counter(tokens)
    place = {token: at for at, token in enumerate(tokens) if token and often[token] == 1}
    framed: dict[int, int] = {}
    for pages, members in template:
        borders = sorted(framed)
        slots: dict[int, list[int]] = {}
        for token in members:
            if token in place:
                slots.setdefault(bisect.bisect(borders, place[token]), []).append(place[token])
        for places in slots.values():
            framed.update(dict.fromkeys(_in_order(places), pages))
    return framed


def main_text(page: str, template: list[tuple[int, list[str]]], pages: int) -> str:
    """The texts that fill the main slots, one line for each block.

    The article of the template holds them, or the page's only article or main element.
    Without one, every slot counts that is not labelled as something else.  An element
    that holds the article is never left out.

    Texts of the template are no content.  Inside an article these are only those on all
    pages of a host, such as a notice, but no headings; if they make up most of the
    article, the pages are copies of each other and keep them.
    """
    tokens = list(_tokens(page))
    shared = {token for _, members in template for token in members}
    framed = {}
    if pages > 2 and any(token.startswith("text ") for token in shared):
        framed = align([_token(*part) for part in tokens], template)
    opened = Counter(name for kind, name, _ in tokens if kind == "open" and name in MAIN)
    in_template = [name for name in MAIN if opened[name] and any(token.startswith(f"<{name} ") for token in shared)]
    main = next(iter(in_template or [name for name in MAIN if opened[name] == 1]), None)

    blocks, block, stack = [], [], []
    inside = skipped = compound = 0
    still_open = Counter()

    def end_innermost() -> str:
        nonlocal inside, skipped, compound
        last, skip, part = stack.pop()
        still_open[last] -= 1
        skipped -= skip
        compound -= part
        inside -= last == main
        return last

    for at, (kind, name, value) in enumerate(tokens):
        if kind == "text":
            if not skipped and (inside or not main) and (main and not compound or at not in framed):
                notice = pages >= SHARED_PAGES and framed.get(at) == pages and not any(still_open[h] for h in HEADINGS)
                block.append((value, notice))
            continue
        if name not in INLINE and block:
            blocks.append(block)
            block = []
        if kind == "open" and name not in EMPTY:
            while stack and stack[-1][0] in ENDS.get(name, ()):
                end_innermost()
            skip = _left_out(name, value) or name == "header" and not inside
            part = not skip and _compound(name, value)
            if skipped and name == main and not inside and opened[main] == 1:
                stack = [(outer, False, part) for outer, _, part in stack]
                skipped = 0
            stack.append((name, skip, part))
            compound += part
            still_open[name] += 1
            skipped += skip
            inside += name == main
        elif kind == "close" and still_open[name]:
            # An end tag also ends the elements left open inside.
            while end_innermost() != name:
                pass
    blocks.append(block)
    length = sum(len(value) for block in blocks for value, _ in block)
    notices = sum(len(value) for block in blocks for value, notice in block if notice)
    copies = 2 * notices > length
    return "\n".join(filter(None, (_clean("".join(value for value, notice in block if copies or not notice)) for block in blocks)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` per row of ``pages`` (page_id, url, html).

    A null html is empty and gives an empty text.  Pages without a url form a host of
    their own.  A host with a single page has that page as its template.  Repeated
    rows stay; other columns are not read.
    """
    folder = new_run_folder(pages.sparkSession, "page-templates")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    deduce_templates(rows, folder).write.parquet(f"{folder}/templates")
    templates = pages.sparkSession.read.parquet(f"{folder}/templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates: dict[str, list[tuple[int, list[str]]]] = {}
            texts = []
            for host, template, size, page in zip(*(batch.column(c) for c in ("host", "template", "size", "html"))):
                host = host.as_py()
                if host not in templates:
                    templates[host] = [(c["pages"], c["tokens"]) for c in template.as_py() or ()]
                texts.append(main_text(page.as_py(), templates[host], size.as_py() or 1))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.join(templates, "host", "left").select("page_id", "url", "host", "template", "size", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
