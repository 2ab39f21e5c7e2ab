"""Main text of web pages: markup and boilerplate go, and so do site templates."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import held, join_held, prepared

# A subtree belongs to the template if it stands beside this many different texts of a host, however large.
MIN_PAGES = 8
# Articles are the main text if they hold this share of the text without boilerplate.
ROOT_SHARE = 0.5
BASE, PRIME = 0x2545F4914F6CDD1D, (1 << 61) - 1

# The names of annotations repeat a formula as source code.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "annotation", "annotation-xml"}
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed", "track", "param"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "label", "picture"} | set("""
    math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt
    mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
# Short parts of lists and tables, which are often equal by chance.
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "caption", "figcaption"}
ROOTS = {"article", "main"}
# Elements that never hold main text.
AWAY = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "fieldset"}
# Whole names in class, id or role, with - for _, that mark menus, adverts, notices, sidebars and reader comments.
COMMENT_NAMES = {"comment", "comments", "comment-body", "comment-content", "comment-form", "comment-list", "comment-respond",
                 "comment-section", "comments-area", "comments-section"}
AWAY_NAMES = COMMENT_NAMES | set("""
    ad ads advert adverts advertisement adsbygoogle ad-banner ad-container ad-slot ad-unit ad-wrapper banner
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner cookie-bar cookie-consent
    cookie-notice copyright dialog disqus disqus-thread footer footer-menu footer-widgets main-footer page-footer
    site-footer menu footer-nav main-menu mobile-menu nav-menu primary-menu side-menu top-menu modal nav navbar
    navigation main-nav main-navigation nav-bar nav-links post-navigation site-nav site-navigation newsletter
    newsletter-signup notice overlay pager pagination popup promo recommended related related-articles
    related-content related-posts replies share share-buttons sharing sidebar left-sidebar right-sidebar side-bar
    sidebar-widget social social-icons social-links social-media social-share sponsor sponsored subscribe
    subscribe-form toolbar widget widget-area""".split())
HEADER_NAMES = {"header", "main-header", "page-header", "site-header"}
# Elements that end when one of the same kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}

_REST = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)(%s)>|[^<]+|<"
TOKEN = re.compile(_REST % r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", re.S)
# For pages on which a quote or tag stays open: there every tag ends at the next >.
LOOSE_TOKEN = re.compile(_REST % r"[^>]*+", re.S)
# Behind the last > of a page there are no tags.
TAIL_TOKEN = re.compile(r"<!--.*|<[!?].*|[^<]+|<()()()", re.S)
TAG_START = re.compile(r"</?[a-zA-Z]")
# End tags of elements whose content is not split into tags: code may hold a < of its own.
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true""", re.I)


class Element:
    __slots__ = ("tag", "parent", "away", "named", "in_root", "begin", "end")

    def __init__(self, tag: str, parent: Element | None, attributes: str, begin: int) -> None:
        self.tag, self.parent, self.begin, self.end = tag, parent, begin, begin
        inside = parent is not None and parent.in_root
        self.in_root = tag in ROOTS or inside
        self.away, self.named = _marks(tag, attributes, inside)


def _marks(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is boilerplate by itself, and whether a name says that it is."""
    if tag in AWAY or tag == "header" and not inside:
        return True, False
    if not attributes or tag in ("html", "body"):
        return False, False
    names = {w for m in NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    if tag in ROOTS:
        return not names.isdisjoint(COMMENT_NAMES), False
    named = not names.isdisjoint(AWAY_NAMES) or not inside and not names.isdisjoint(HEADER_NAMES)
    return HIDDEN.search(NAMES.sub("", attributes)) is not None, named


def _settle(elements: list[Element]) -> None:
    """Pass boilerplate down to all inside it. A name does not count on what
    holds an article: it describes the layout there. Reader comments are no articles."""
    holders = set()
    for e in reversed(elements):
        if e.parent and (e in holders or e.tag in ROOTS and not e.away):
            holders.add(e.parent)
    for e in elements:
        e.away = e.away or e.named and e not in holders or e.parent is not None and e.parent.away


def parse(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Block elements, and the page's blocks of text with the element that holds each.

    Inline markup joins its text to the block around it, a <br> is white
    space. Unclosed and stray tags are taken as browsers take them.
    """
    top = Element("html", None, "", 0)
    elements, blocks, text = [top], [], []
    current, place, opened = top, 0, Counter()
    pattern, last = TOKEN, html.rfind(">")

    def flush() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                blocks.append((current, words))
            text.clear()

    def close(until: Element) -> None:
        nonlocal current
        while current is not until:
            current.end = len(blocks)
            opened[current.tag] -= 1
            current = current.parent

    while place < len(html):
        token = (pattern if place < last else TAIL_TOKEN).match(html, place)
        if token[0] == "<" and pattern is TOKEN and place < last and TAG_START.match(html, place):
            pattern = LOOSE_TOKEN
            continue
        tag, place = token[2], token.end()
        if not tag:
            piece = token[0]
            if not piece.startswith(("<!", "<?")):
                text.append(piece)
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in RAW:
            if not token[1] and not token[3].endswith("/"):
                end = RAW_ENDS[tag].search(html, place)
                place = end.start() if end else len(html)
            continue
        flush()
        if tag in VOID:
            continue
        if token[1]:
            if opened[tag]:
                node = current
                while node.tag != tag:
                    node = node.parent
                close(node.parent)
            continue
        ends = SIBLINGS.get(tag, set()) | ({"p"} if current.tag == "p" or tag in SIBLINGS else set())
        if current.tag in ends:
            close(current.parent)
            if current.tag in ends:
                close(current.parent)
        if token[3].endswith("/"):
            continue
        current = Element(tag, current, token[3], len(blocks))
        opened[tag] += 1
        elements.append(current)
    flush()
    close(top)
    top.end = len(blocks)
    _settle(elements)
    return elements, blocks


def _may_be_template(element: Element) -> bool:
    """Prose and single items inside an article are never a template: articles are reprinted, and items recur."""
    return element.tag not in ROOTS | {"html", "body"} and not (element.in_root and element.tag in PROSE | ITEMS)


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _hashes(elements: list[Element], blocks: list[tuple[Element, str]]) -> list[tuple[Element, int]]:
    """Hashes of the subtrees with text that a template could hold.

    A subtree is its tag and a run of blocks. Hashes of the runs from the
    first block on are taken once; the hash of any other run follows from two.
    """
    sums, powers = [0], [1]
    for holder, text in blocks:
        sums.append((sums[-1] * BASE + _digest(f"{holder.tag}\n{text}")) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    return [(e, _digest(f"{e.tag} {e.end - e.begin} {(sums[e.end] - sums[e.begin] * powers[e.end - e.begin]) % PRIME}"))
            for e in elements if e.end > e.begin and _may_be_template(e)]


def _joined(elements: list[Element], blocks: list[tuple[Element, str]], gone: Collection[int] = ()) -> str:
    """The text that is left: that of the articles, if they hold most of it."""
    kept = [(e.in_root, text) for i, (e, text) in enumerate(blocks) if not e.away and i not in gone]
    inside = sum(len(text) for in_root, text in kept if in_root)
    rooted = inside >= ROOT_SHARE * sum(len(text) for _, text in kept) and any(e.in_root and not e.away for e in elements)
    return "\n".join(text for in_root, text in kept if in_root or not rooted)


def subtrees(html: str) -> tuple[int, list[int]]:
    """Hash of the page's main text, and distinct hashes of the element
    subtrees with text that a template could hold."""
    elements, blocks = parse(html)
    return _digest(_joined(elements, blocks)), list({h for _, h in _hashes(elements, blocks)})


def main_text(html: str, templates: Collection[int] = ()) -> str:
    """Blocks of the page's articles, or of its body if they do not hold most
    of its text, without boilerplate and without the subtrees in ``templates``."""
    elements, blocks = parse(html)
    known, gone, done = set(templates), set(), 0
    for e, h in _hashes(elements, blocks) if known else ():
        if h in known and e.end > done:
            gone.update(range(max(e.begin, done), e.end))
            done = e.end
    return _joined(elements, blocks, gone)


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(_page, _templates): the template subtrees that each page holds, for
    ``pages`` with columns _page, _host and html.

    A large host may have many templates, so each page gets only its own.
    """
    @F.arrow_udf("struct<text: bigint, hashes: array<bigint>>")
    def parts(html: pa.Array) -> pa.Array:
        text, hashes = zip(*(subtrees(x.as_py() or "") for x in html)) if len(html) else ((), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))], ["text", "hashes"])

    parsed = held(pages.where("_host <> ''").select("_page", "_host", parts("html").alias("parts"))
                  .select("_page", "_host", "parts.*"), "page-subtrees")
    single = parsed.select("_page", "_host", "text", F.explode("hashes").alias("hash"))
    # Copies of a text are one text: what recurs only with them is part of it.
    recurring = held(single.select("_host", "hash", "text").distinct().groupBy("_host", "hash")
                     .agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).drop("n"), "site-templates")
    found = join_held(single.drop("text"), recurring, ["_host", "hash"], "inner", ("_host",))
    return held(found.groupBy("_page").agg(F.sort_array(F.collect_set("hash")).alias("_templates")), "page-templates")


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with column text, the main text of column html.

    Element subtrees are hashed and counted per host of the url. Those that
    stand beside at least ``min_pages`` different texts are the host's template
    and are deleted, whatever the number of its pages. Pages without a host have
    no template. Null or empty html has an empty text. Pages with equal texts
    count once.
    """
    prepared(pages.sparkSession)

    @F.arrow_udf("string")
    def texts(html: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", t.as_py() or ()) for x, t in zip(html, templates)], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#:]+)", 1))
    named = pages.withColumn("_host", host).withColumn("_page", F.xxhash64("_host", "html"))
    joined = join_held(named, page_templates(named, min_pages), ["_page"], "left")
    others = [F.col(f"`{c}`") for c in pages.columns if c != "text"]
    return joined.select(*others, texts("html", "_templates").alias("text"))
