"""Extract the main text of web pages with wrappers induced from pages of the same host."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.llm.stored import small_side
from velora.llm.urls import host
from velora.session import stored

#: At most about so many pages of a host are aligned together.
GROUP = 200
#: A text is part of the template if so large a share of at least so many aligned pages has it in the same place.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 5
#: Articles that differ from the template in a smaller share of their characters are near copies of one article.
OWN_SHARE = 0.2

# Elements that start a block of text of their own, and those that never have content.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no running text: those that end at the next end tag or with the page, and those with elements inside.
RAW = set("script style title textarea iframe".split())
SKIPPED = set("noscript template svg math select object".split())
# Elements, and words in class, id or role, that mark what is not the article.
ASIDE = set("nav aside footer form menu dialog button".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup "
    "promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside these in one name, as in comment-list. Any other word makes it a name of something else.
NEUTRAL_WORDS = set(
    "area bar block body bottom box button container content count form group inner item left links list main outer panel right section "
    "site slot thread top wrap wrapper".split()
)
# Words that only say in an article where its own heading is.
HEADING_WORDS = {"header", "masthead"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""",
    re.DOTALL,
)
SKIPPED_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<script\b[^>]*+(?<!/)>.*?(?:</script|\Z)|<(/?)({"|".join(sorted(SKIPPED))})(?=[\s/>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Paths(dict):
    """Numbers for the places of elements: by the number of the element around it and its own label. 0 is the page."""

    def __init__(self) -> None:
        super().__init__()
        self.above = [0]

    def __missing__(self, place: tuple[int, str]) -> int:
        self[place] = len(self.above)
        self.above.append(place[0])
        return self[place]


@lru_cache(maxsize=4096)
def _names(attributes: str) -> tuple[str, frozenset[str]]:
    """A label of the first class or role, and the words of class, id and role that mark an aside.

    Ids often differ from element to element, so they are no label. A name counts as a mark if all its words are such words
    or neutral: comments and comment-list do, search-results and has-sidebar do not.
    """
    found = {x[1].lower(): v for x in reversed([*NAMES.finditer(attributes)]) if (v := x[2] or x[3] or x[4])}
    label = next((f".{found[name]}" for name in ("class", "role") if name in found), "")
    marks: set[str] = set()
    for name in " ".join(found.values()).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words <= ASIDE_WORDS | NEUTRAL_WORDS:
            marks |= words & ASIDE_WORDS
    return label, frozenset(marks)


def skipped(html: str) -> dict[int, int]:
    """Where each element of SKIPPED starts and ends. Those without an end tag of their own are left out, as are empty ones."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in SKIPPED}
    for m in SKIPPED_TAG.finditer(html):
        if not m[2]:
            continue
        tag = m[2].lower()
        if not m[1]:
            if tag not in ("svg", "math") or not m[3].endswith("/"):
                opened[tag].append(m.start())
        elif opened[tag]:
            ends[opened[tag].pop()] = m.end()
    return ends


def blocks(html: str, paths: Paths) -> list[tuple[int, bool, str]]:
    """The blocks of text outside asides in page order: the place of the element around it, whether it lies in
    an article or main element, and the text with white space turned into single spaces.

    Elements that mark an aside do not count as one if they lie around the article with the most text or, on pages
    without article and main elements, if they are a form with over half of the text.
    """
    # Marks are numbers of elements that may be asides, and kinds has the reason for each. Articles are numbers too, and
    # around has the marks outside each; number 0 is the page outside all articles.
    kinds: list[str] = []
    around: list[tuple[int, ...]] = [()]
    stack: list[tuple[str, int, tuple[int, ...], int]] = [("", 0, (), 0)]
    out: list[tuple[int, tuple[int, ...], int, str]] = []
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((*stack[-1][1:], text))

    at, end, ends = 0, len(html), None
    while at < end:
        m = TAG.search(html, at)
        if not m:
            parts.append(html[at:])
            break
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            if any(tag == s[0] for s in stack):
                if tag in BLOCKS or stack[-1][0] == tag:
                    flush()
                while stack.pop()[0] != tag:
                    pass
            elif tag in BLOCKS:
                flush()
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
            continue
        if tag in SKIPPED:
            ends = skipped(html) if ends is None else ends
            at = ends.get(m.start(), at)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            else:
                parts.append(" " if tag == "br" else "")
            continue
        name, words = _names(m[3] or m[6] or "")
        if tag in BLOCKS:
            flush()
            shut = CLOSES.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in shut:
                    del stack[i:]
                    break
                if stack[i][0] in BLOCKS:
                    break
        elif tag not in ASIDE and not words:
            if tag in ("td", "th"):
                parts.append(" ")
            continue
        _, path, marks, article = stack[-1]
        if tag == "main" or (tag == "article" and all(s[0] != "article" for s in stack)):
            article = len(around)
            around.append(marks)
        elif tag == "h1" and article:  # words do not decide on the heading of an article
            marks = tuple(i for i in marks if kinds[i] != "words" or i in around[article])
        elif tag in ASIDE or (tag == "header" and not article):
            marks = (*marks, len(kinds))
            kinds.append(tag)
        elif tag not in ("html", "body", "article") and words - (HEADING_WORDS if article else set()):
            marks = (*marks, len(kinds))
            kinds.append("words")
        if len(marks) > len(stack[-1][2]):
            flush()
        stack.append((tag, paths[path, tag + name], marks, article))
    flush()
    if len(around) > 1:
        sizes = Counter()
        for _, marks, article, text in out:
            sizes[article] += len(text) if article and marks == around[article] else 0
        wrappers = set(around[max(sizes, key=sizes.__getitem__, default=0)])
    else:
        held = Counter()
        for _, marks, _, text in out:
            held.update(dict.fromkeys(marks, len(text)))
        wrappers = {i for i, n in held.items() if kinds[i] == "form" and 2 * n > sum(len(x[3]) for x in out)}
    return [(path, article > 0, text) for path, marks, article, text in out if wrappers.issuperset(marks)]


def shape(places: list[int], paths: Paths) -> tuple[int, ...]:
    """The tree of elements around the texts of a page, each after the one around it; equal siblings are one."""
    tree: dict[int, None] = {0: None}
    for place in places:
        new = []
        while place not in tree:
            new.append(place)
            place = paths.above[place]
        tree.update(dict.fromkeys(reversed(new)))
    return tuple(tree)


def heaviest(children: list[int], order: dict[int, int], weights: dict[int, int]) -> list[int]:
    """The children of greatest total weight whose places in ``order`` rise."""
    lasts: list[int] = []  # places in order, with the best totals that end there, both rising
    totals: list[int] = []
    before: dict[int, int | None] = {}
    for child in children:
        at = bisect_left(lasts, order[child])
        total = weights[child] + (totals[at - 1] if at else 0)
        before[child] = lasts[at - 1] if at else None
        to = at
        while to < len(lasts) and totals[to] <= total:
            to += 1
        lasts[at:to], totals[at:to] = [order[child]], [total]
    child_at, chosen, last = {order[c]: c for c in children}, [], lasts[-1] if lasts else None
    while last is not None:
        chosen.append(child_at[last])
        last = before[chosen[-1]]
    return chosen


def matched(a: tuple[int, ...], b: tuple[int, ...], paths: Paths) -> set[int]:
    """The largest simple tree matching of two trees: equal labels in equal order, parents before children.

    Siblings have different labels, so an element can only match the one at the same place.
    """
    order = {place: i for i, place in enumerate(b)}
    children: dict[int, list[int]] = {place: [] for place in a if place in order}
    for place in children:
        if place:
            children[paths.above[place]].append(place)
    weights, chosen = {}, {}
    for place in reversed(children):
        chosen[place] = heaviest(children[place], order, weights)
        weights[place] = 1 + sum(weights[c] for c in chosen[place])
    kept, waiting = set(), [0]
    while waiting:
        kept.add(place := waiting.pop())
        waiting += chosen[place]
    return kept


def template(pages: list[tuple[tuple[int, str], ...]], paths: Paths, own: float = 0.0) -> set[tuple[int, str]]:
    """The texts, with their places, that nearly all pages have at one place of the most common shape.

    Equal pages count once. So do all pages that would keep less than a share ``own`` of their characters: these are
    near copies of one text, which must not take it for template.
    """
    pages = sorted(set(pages))
    shapes = [shape([place for place, _ in page], paths) for page in pages]
    common = Counter(shapes).most_common(1)[0][0]
    slots = {s: matched(s, common, paths) for s in set(shapes)}
    aligned = [{x for x in page if x[0] in slots[s]} for page, s in zip(pages, shapes)]

    def frequent(rows: list[set[tuple[int, str]]]) -> set[tuple[int, str]]:
        counts = Counter(x for row in rows for x in row)
        return {x for x, n in counts.items() if n >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * len(rows))}

    found = frequent(aligned)
    alike = [sum(len(x[1]) for x in page if x not in found) < own * sum(len(x[1]) for x in page) for page in pages]
    if any(alike):
        found = frequent([row for i, row in enumerate(aligned) if not alike[i] or i == alike.index(True)])
    return found


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each page of one host: blocks joined by two line feeds.

    If a page marks its article, nothing outside it is content. What nearly all different articles of the host have
    at one place is template, and so is what nearly all pages have where no article is marked; the rest is content, but for asides.
    """
    paths = Paths()
    found = [blocks(html, paths) for html in pages]
    articles = [tuple((path, text) for path, inside, text in page if inside) for page in found]
    wholes = [tuple((path, text) for path, _, text in page) for page in found]
    marked = template([a for a in articles if a], paths, OWN_SHARE) if any(articles) else set()
    unmarked = template([w for w in wholes if w], paths) if any(w and not a for a, w in zip(articles, wholes)) else set()
    return ["\n\n".join(x[1] for x in a or w if x not in (marked if a else unmarked)) for a, w in zip(articles, wholes)]


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text (the main text, empty if none) and n_chars.

    Pages of a host are dealt to groups of about GROUP pages, so that a large host is spread over many tasks, and each
    group gets its own wrapper. Pages without a host form one host; null pages count as empty; equal rows are kept each.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host(F.col("url")).alias("host"))
    hosts = rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    rows = rows.join(small_side(stored(hosts, "hosts")), "host")
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit(4), "page_id"), F.col("parts"))).drop("parts")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": main_texts([h or "" for h in group["html"]])})

    texts = rows.groupBy("host", "part").applyInPandas(run, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
