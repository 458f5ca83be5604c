"""Main text of web pages by wrapper induction.

The element trees of a host's pages are aligned with each other by simple tree matching
into one wrapper tree. A node whose text is the same on every page is part of the host's
template; nodes whose text varies are slots for content. Copies of a page count once, and
what stands inside an article element is never taken for template. Elements that never hold an
article (menus, forms, adverts, comments...) are left out wherever they stand, which is
also all that can be told for hosts with a single page.
"""

from __future__ import annotations

import json
import re
import zlib
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import run_dir

MIN_PAGES = 10  # that a part must be on to be template; two are enough on hosts with fewer pages
LEAST_OWN = 0.1  # own text of a small host's pages for each character they share; with less they are versions of one page
LARGE_HOSTS = 1000  # a host with at least one page in so many is large, so there are no more large hosts than that
HOSTS_HELD = 5000
DEEPEST = 100  # levels of a wrapper; what is nested deeper hangs there side by side, named by its whole path

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|noscript|template|svg|iframe|title)\b(?:[^>"']++|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INVISIBLE = re.compile(r"(?:^|[;\s])visibility\s*:\s*hidden")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr br img".split())
_NO_ARTICLE = set("head nav footer aside button select option dialog menu object canvas audio video map".split())
_NO_ARTICLE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "ad-banner ad-container ad-slot adsbygoogle comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu "
    "main-nav main-navigation nav-bar nav-menu newsletter-signup page-footer related-articles related-posts search-form "
    "share-buttons site-footer site-nav site-navigation social-links social-share widget-area".split())
_ARTICLE = {"article", "main"}
_FORM = 2  # inside a form, but in nothing else that never holds an article
_PAGE_HEAD = {"header", "masthead", "site-header"}  # boilerplate at the top of a page, but the title inside an article
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}


def read_page(html: str) -> list[tuple[tuple[str, ...], str, bool, bool]]:
    """Blocks of text in page order: path of elements, text, never an article, inside an article element."""
    blocks, pieces, links = [], [], []
    # Tag, label, never an article, inside an article, how many elements that never hold an article are around that one.
    stack = [("", "", False, False, 0)]

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            linked = " ".join("".join(links).split())
            only_links = not stack[-1][3] and linked == text and any(s[0] == "li" for s in stack)
            path = tuple(s[1] for s in stack[1:] if s[0] not in _INLINE)
            blocks.append((path, text, stack[-1][2] or only_links, *stack[-1][3:]))
        pieces.clear()
        links.clear()

    def text_until(end: int) -> None:
        if end > at:
            text = unescape(html[at:end])
            pieces.append(text)
            if any(s[0] == "a" for s in stack):
                links.append(text)

    at = 0
    for m in _TOKEN.finditer(html):
        text_until(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            pieces.append(" ")
            links.append(" ")
        if tag in _VOID:
            continue
        if m["close"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if tag in _INLINE and stack[k][0] not in _INLINE:
                    break
            continue
        if tag not in _INLINE:
            ends = _CLOSES.get(tag, {"p"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends or stack[k][0] == "p":
                    del stack[k:]
                    break
                if stack[k][0] not in _INLINE and not (tag == "tr" and stack[k][0] in ends):
                    break
        _, _, never, article, around = stack[-1]
        names = {}
        for name, *values in _ATTRIBUTE.findall(m["attrs"]) if m["attrs"] else ():
            names.setdefault(name.lower(), "".join(values).lower())
        words = {w for name in ("class", "id", "role") for w in names.get(name, "").split()}
        if tag in _ARTICLE or names.get("role") in _ARTICLE:
            never, article, around = False, True, around + (never == 1)
        elif tag not in ("html", "body"):
            barred = tag in _NO_ARTICLE or "hidden" in names or names.get("aria-hidden") == "true" \
                or bool(words & _NO_ARTICLE_NAMES or _INVISIBLE.search(names.get("style", ""))) \
                or not article and (tag in _PAGE_HEAD or bool(words & _PAGE_HEAD))
            never = True if barred or never == 1 else never or (tag == "form" and _FORM)
        label = ".".join([tag, *sorted(w for w in re.split(r"[^a-z]+", names.get("class", "")) if w)])
        stack.append((tag, label, never, article, around))
    text_until(len(html))
    flush()
    # Some pages are one large form.
    whole = sum(len(b[1]) for b in blocks if b[2] == _FORM) > sum(len(b[1]) for b in blocks if not b[2])
    return _settle_articles([(path, text, never and not (whole and never == _FORM), *rest) for path, text, never, *rest in blocks])


def _settle_articles(blocks: list[tuple]) -> list[tuple[tuple[str, ...], str, bool, bool]]:
    """Tell the page's article from teasers and comments, which may be article elements too.

    An article element inside a menu, sidebar and the like counts only where no other stands
    outside of them, and where it has more text than the rest of the page.
    """
    least = min((b[4] for b in blocks if b[3] and not b[2]), default=0)
    if least:
        inside = sum(len(b[1]) for b in blocks if b[3] and not b[2] and b[4] == least)
        if inside <= sum(len(b[1]) for b in blocks if not b[3] and not b[2]):
            least = 0
    return [(path, text, never or article and around > least, article and around <= least)
            for path, text, never, article, around in blocks]


def content(blocks: list[tuple]) -> list[tuple]:
    """The blocks that may be the page's content: those of its article elements, if it has any, and its title."""
    blocks = [b for b in blocks if not b[2]]
    return [b for b in blocks if b[3] or b[0] and b[0][-1].split(".")[0] == "h1"] if any(b[3] for b in blocks) else blocks


# A wrapper node is [label, distinct pages with own text, its smallest and largest text hash, length, children].
# Pages are named by a hash of their content; the MIN_PAGES smallest hashes tell whether there are that many.


def page_tree(blocks: list[tuple]) -> list:
    """The tree of the page outside its article elements, in which siblings with the same label are one node."""
    root, texts = ["", [], 0, 0, 0, []], {}
    page = zlib.crc32("\n".join(b[1] for b in content(blocks)).encode("utf-8", "replace"))
    for path, text, never, article in blocks:
        if never or article:
            continue
        node = root
        for label in (path if len(path) <= DEEPEST else (*path[:DEEPEST - 1], "/".join(path[DEEPEST - 1:]))):
            child = next((c for c in node[5] if c[0] == label), None)
            if child is None:
                node[5].append(child := [label, [], 0, 0, 0, []])
            node = child
        texts[id(node)] = zlib.crc32(text.encode("utf-8", "replace"), texts.get(id(node), 0))
        node[1:5] = [[page], texts[id(node)], texts[id(node)], node[4] + len(text)]
    return root


def match(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size of the largest order-keeping match, and the matched children."""
    if a[0] != b[0]:
        return 0, []
    x, y = a[5], b[5]
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    size = [[match(p, q)[0] if p[0] == q[0] else 0 for q in y] for p in x]
    for i in range(len(x)):
        for j in range(len(y)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size[i][j])
    pairs, i, j = [], len(x), len(y)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + best[-1][-1], pairs[::-1]


def merge(a: list, b: list) -> list:
    """Align two trees of one host; nodes without a partner are kept in order."""
    low, high = (min(a[2], b[2]), max(a[3], b[3])) if a[1] and b[1] else (a[2] + b[2], a[3] + b[3])
    if [c[0] for c in a[5]] == [c[0] for c in b[5]]:  # most pages of a host
        pairs = [(i, i) for i in range(len(a[5]))]
    else:
        pairs = match(a, b)[1]
    children, i, j = [], 0, 0
    for p, q in [*pairs, (len(a[5]), len(b[5]))]:
        children += a[5][i:p] + b[5][j:q]
        if p < len(a[5]):
            children.append(merge(a[5][p], b[5][q]))
        i, j = p + 1, q + 1
    return [a[0], sorted({*a[1], *b[1]})[:MIN_PAGES], low, high, max(a[4], b[4]), children]


def template_slots(wrapper: list) -> list[str]:
    """Paths whose text is the same on all of the pages that have them."""
    slots, open_nodes = {}, [(wrapper, ())]
    while open_nodes:
        node, path = open_nodes.pop()
        if node[1]:  # pages that order their elements differently have several nodes for a path
            pages, texts, lengths = slots.setdefault("/".join(path), (set(), set(), []))
            pages.update(node[1])
            texts.update(node[2:4])
            lengths.append(node[4])
        open_nodes += [(c, (*path, c[0])) for c in node[5]]
    few = len(set().union(*(pages for pages, *_ in slots.values()))) < MIN_PAGES
    same = {path for path, (pages, texts, _) in slots.items() if len(pages) >= (2 if few else MIN_PAGES) and len(texts) == 1}
    shared, own = (sum(max(slots[path][2]) for path in paths) for paths in (same, slots.keys() - same))
    return [] if few and own < LEAST_OWN * shared else sorted(same)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of ``pages`` (host, html): host, wrapper (the tree as JSON)."""
    def emit(wrappers: dict, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": pa.array(wrappers, pa.string()), "part": pa.array([part] * len(wrappers), pa.int64()),
                                           "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())})

    def induced(batches):
        wrappers, part = {}, TaskContext.get().partitionId()
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                tree = page_tree(read_page(html.as_py()))
                wrappers[host] = merge(wrappers[host], tree) if host in wrappers else tree
                if len(wrappers) > HOSTS_HELD:
                    yield emit(wrappers, part)
                    wrappers = {}
        if wrappers:
            yield emit(wrappers, part)

    def merged(table: pa.Table) -> pa.Table:
        wrapper = None
        for text in table.column("wrapper"):
            tree = json.loads(text.as_py())
            wrapper = merge(wrapper, tree) if wrapper else tree
        return pa.table({"host": table.column("host")[:1], "part": pa.array([0], pa.int64()), "wrapper": [json.dumps(wrapper)]})

    schema = "host string, part long, wrapper string"
    parts = pages.mapInArrow(induced, schema)
    # A host on many partitions is merged in two steps, so that no task gets a tree from each of them.
    some = parts.groupBy("host", F.expr("part % 64")).applyInArrow(lambda _, t: merged(t), schema)
    return some.groupBy("host").applyInArrow(merged, schema).select("host", "wrapper")


def main_text(html: str, template: set[str]) -> str:
    """The content blocks of a page, one on each line."""
    return "\n".join(text for path, text, _, article in content(read_page(html)) if article or "/".join(path) not in template)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line feeds. A null or empty page has an empty text; pages without
    a url count as one host; repeated rows each give a row; other columns are ignored.

    The templates of large hosts are broadcast, so the pages of such a host stay where they
    are; only the pages of the other hosts are dealt out by host to meet their template.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def slots(batches):
        for batch in batches:
            found = [template_slots(json.loads(w)) for w in batch.column("wrapper").to_pylist()]
            rows = [(h, s) for h, s in zip(batch.column("host").to_pylist(), found) if s]
            yield pa.RecordBatch.from_pydict({"wrapper_host": pa.array([h for h, _ in rows], pa.string()),
                                              "template": pa.array([s for _, s in rows], pa.list_(pa.string()))})

    def extracted(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), set(template.as_py() or ()))
                     for html, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    staged = run_dir(pages.sparkSession, "page-templates")
    induce_wrappers(pages.select("host", "html")).mapInArrow(slots, "wrapper_host string, template array<string>").write.parquet(staged)
    templates = pages.sparkSession.read.parquet(staged)
    large = [r["host"] for r in pages.groupBy("host").count().where(F.col("count") * LARGE_HOSTS >= pages.count()).collect()]

    def with_template(some: DataFrame, known: DataFrame) -> DataFrame:
        return some.join(known, some["host"] == known["wrapper_host"], "left")

    return with_template(pages.where(F.col("host").isin(large)), F.broadcast(templates.where(F.col("wrapper_host").isin(large)))) \
        .unionAll(with_template(pages.where(~F.col("host").isin(large)), templates.where(~F.col("wrapper_host").isin(large)))) \
        .select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "template") \
        .mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
