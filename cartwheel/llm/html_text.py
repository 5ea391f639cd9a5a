"""Main text of web pages by composite text density.

Every element of a page gets a density: characters for each tag below it, less the
more of them belong to links.  An element's sum of its children's densities is
greatest where the text is.  The search starts from the element of greatest sum; the
least density on its path from the body is the threshold that parts of the text have to
reach, and the largest ancestor all of whose rivals fall short is the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.tables import table_path

_MARKUP = r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(ATTRIBUTES)(?:>|(?P<unclosed>))"
_TOKEN = re.compile(_MARKUP.replace("ATTRIBUTES", r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"), re.S)
#: For the rest of a page with an odd quote: the next ``>`` ends a tag, quoted or not.
_UNQUOTED_TOKEN = re.compile(_MARKUP.replace("ATTRIBUTES", r"[^>]*+"), re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|aria-hidden|hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
_RAW = frozenset("script style textarea title noscript iframe template svg math xmp".split())
#: Elements that never hold an article's text.
_NOT_TEXT = _RAW | frozenset("head nav header footer aside form button select option menu dialog object canvas audio video label".split())
#: Of these, a form may enclose the whole page.
_NEVER_TEXT = _NOT_TEXT - {"form"}
_BLOCKS = frozenset("""address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul caption center""".split())
#: A start tag of the first kind ends an open element of the second kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Whole names in class, id or role of parts around an article.
_AROUND = re.compile(r"""ads?|advert\w*|sponsor(?:s|ed)?|promo(?:s|tions?)?|banner|nav|navbar|navigation|menu|breadcrumbs?|side-?bar|
 footer|cookies?|consent|notice|newsletter|subscribe|comments?|disqus_thread|respond|reply|replies|share|sharing|social|
 related|recommend(?:ed|ations?)|popup|modal|login|search|pagination|pager|toolbar|widget|complementary|contentinfo|alert|dialog|
 (?:site|page|main|top|primary|secondary)[_-](?:header|footer|nav|navigation|menu|sidebar)|
 (?:ads?|cookies?|consent|newsletter|comments?|share|sharing|social|related|recommended|login|search|sidebar|widget|nav|menu)[_-](?:
 area|banner|bar|box|buttons?|consent|container|form|icons?|links?|list|notice|popup|posts?|section|slot|stories|unit|wrapper)
 """, re.I | re.X)


@dataclass(slots=True)
class _Node:
    tag: str
    hidden: bool = False
    parent: "_Node | None" = None
    parts: list = field(default_factory=list)
    chars: int = 0
    plain: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    total: float = 0.0


def _is_hidden(tag: str, attributes: str) -> bool:
    """Whether an element is one of those around the article, by its tag or attributes."""
    if tag in _NOT_TEXT:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attributes and "hidden" not in attributes.lower():
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role") and any(map(_AROUND.fullmatch, value.split())) or name == "hidden" \
                or name == "aria-hidden" and value.lower() == "true" \
                or name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def parse(page: str) -> _Node:
    """The page's element tree; missing and stray end tags are taken as browsers do."""
    root = at = _Node("html")
    position, token = 0, _TOKEN
    match = token.search(page)
    while match:
        if match["unclosed"] is not None:
            # The search for the end of a tag went through the whole page, so it must not be repeated for each tag.
            if token is _UNQUOTED_TOKEN:
                break
            token = _UNQUOTED_TOKEN
            match = token.search(page, match.start())
            continue
        if match.start() > position:
            at.parts.append(page[position:match.start()])
        position, tag = match.end(), (match[2] or "").lower()
        if match[1]:
            node = at
            while node.parent and node.tag != tag:
                if tag not in _BLOCKS and node.tag in _BLOCKS:
                    break
                node = node.parent
            if node.tag == tag and node.parent:
                at = node.parent
        elif tag:
            if tag in _BLOCKS:
                node = at
                while node.parent and node.tag not in ("div", "article", "section", "body", "td", "blockquote"):
                    if node.tag == "p" or node.tag in _ENDS.get(tag, ()):
                        at = node.parent
                        break
                    if tag in _ENDS and node.tag in ("ul", "ol", "dl", "table"):
                        break
                    node = node.parent
            node = _Node(tag, _is_hidden(tag, match[3]), at)
            at.parts.append(node)
            if tag in _RAW and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
                position = end.end() if end else len(page)
            elif tag not in _VOID and not match[3].endswith("/"):
                at = node
        match = token.search(page, position)
    at.parts.append(page[position:])
    return root


def _show_main_parts(root: _Node) -> None:
    """Take back in what holds most of the page's plain text, a main element or the longest article.

    Names can mislead: a wrapper of the whole page may be named for its menu's state.
    """
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, _Node)]
    for node in reversed(nodes):
        if node.tag != "a":
            node.plain = sum(p.plain if isinstance(p, _Node) else len(p.strip()) for p in node.parts)
    articles = [n for n in nodes if n.tag == "article"]
    for part in [n for n in nodes if n.tag == "main"] + sorted(articles, key=lambda n: n.plain)[-1:]:
        for node in _ancestors(part):
            node.hidden = node.hidden and (node.tag in _NEVER_TEXT or not part.plain)
    for node in nodes:
        node.hidden = node.hidden and (node.tag in _NEVER_TEXT or 2 * node.plain <= root.plain)


def _nodes(root: _Node) -> list[_Node]:
    """All elements outside hidden ones, parents first."""
    found = [root]
    for node in found:
        found += [p for p in node.parts if isinstance(p, _Node) and not p.hidden]
    return found


def _measure(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, _Node) and not p.hidden]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        is_link = node.tag == "a"
        node.link_chars = node.chars if is_link else sum(c.link_chars for c in children)
        node.link_tags = node.tags + 1 if is_link else sum(c.link_tags for c in children)
    body = nodes[0]
    page_links = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        plain, links = node.chars - node.link_chars, node.link_chars
        if node.chars:
            base = math.log(node.chars / max(1, plain) * links + page_links * node.chars + math.e)
            ratio = (node.chars / max(1, links)) * (max(1, node.tags) / max(1, node.link_tags))
            node.density = node.chars / max(1, node.tags) * math.log(max(ratio, 1.0) + 1e-9) / base if links \
                else node.chars / max(1, node.tags) * math.log(node.chars * max(1, node.tags) + 1) / base
        node.total = sum(p.density for p in node.parts if isinstance(p, _Node) and not p.hidden)


def _article(nodes: list[_Node]) -> _Node:
    """The subtree of the greatest density sum, widened while the text around it is as dense."""
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        return nodes[0]
    threshold, node = best.density, best
    while node.parent and node.tag != "body":
        threshold, node = min(threshold, node.density), node.parent
    while best.parent and best.tag not in ("article", "main", "body"):
        beside = [p for p in best.parent.parts if isinstance(p, _Node) and not p.hidden and p is not best]
        texts = any(isinstance(p, str) and p.strip() for p in best.parent.parts)
        if best.parent.tag != "html" and (texts or not beside or any(p.density >= threshold for p in beside)
                                          or best.tag in ("p", "b", "i", "em", "strong", "span", "li")):
            best = best.parent
        elif any(n.tag in ("article", "main") for n in _ancestors(best)):
            best = best.parent
        else:
            break
    return best


def _ancestors(node: _Node) -> Iterator[_Node]:
    while node.parent:
        node = node.parent
        yield node


def _blocks(article: _Node) -> list[str]:
    """The article's blocks of text in page order, white space folded."""
    blocks, run = [], []
    stack: list = [article]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append("".join(run))
            run.clear()
        elif isinstance(part, str):
            run.append(part)
        elif not part.hidden:
            edge = [None] if part.tag in _BLOCKS else []
            stack += [*edge, *reversed(part.parts), *edge]
            if part.tag == "br":
                run.append(" ")
    blocks.append("".join(run))
    folded = (" ".join(html.unescape(b).split()) for b in blocks)
    return [b for b in folded if b]


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty for a null page or one without text."""
    if not page:
        return ""
    root = parse(page)
    _show_main_parts(root)
    nodes = _nodes(root)
    _measure(nodes)
    return "\n".join(_blocks(_article(nodes)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row with page_id, url and html.

    Markup, scripts, menus, headers, footers, sidebars, notices, adverts, forms and
    comments go; everything else of the article stays whole.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {kind}, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(spark.read.parquet(table_path(tables_dir, "pages")))
