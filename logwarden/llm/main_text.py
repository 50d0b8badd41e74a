"""The main text of web pages, from flat text blocks classified by a decision tree.

A page is read as a row of text blocks: every block-level tag ends one.  A
block is described by its words, the share of them inside links, the same for
its neighbours, and by whether a surrounding element says what it holds (an
article, or a menu, footer, advert and so on).  A decision tree fitted on the
small table of labelled blocks below tells text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table, text_of

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object|select|button|textarea"
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:"[^"]*"|'[^']*'|[^'"<>])*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""",
    re.S | re.I,
)
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold something else than the article.
ASIDE_TAGS = frozenset("nav footer aside header menu dialog".split())
MAIN_TAGS = frozenset("article main".split())
#: What an element without surrounding ones is in: no name, no article, nothing beside it, no form.
OUTSIDE = ("", False, False, 0)
#: Words in a class, id or role that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header masthead"
    " footer sidebar aside complementary contentinfo widget related cookie cookies consent notice alert popup modal newsletter"
    " subscribe share social form login search comment comments reply replies respond discussion disqus".split()
)
#: Names that tell what the page has beside an element, not what the element is.
LAYOUT = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+?[-_](?:free|fixed|sticky|disabled|enabled|closed|hidden|visible|count)(?:[-_]\S+)?(?!\S))"
)
#: Names of reader comments, which may well be longer than the article.
COMMENTS = frozenset("comment comments reply replies respond discussion disqus".split())
#: Elements that are one line or paragraph of an article.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

FEATURES = ("words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "in_article", "in_aside")
#: Labelled blocks of typical pages: the features above, then 1 for main text and 0 for the rest.
LABELLED = np.array(
    [
        # menus and link lists
        (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0),
        (2, 1.0, 3, 1.0, 30, 0.0, 0, 0, 0), (6, 0.9, 4, 1.0, 5, 1.0, 0, 0, 0), (12, 0.8, 40, 0.0, 9, 0.9, 0, 0, 0),
        # adverts, notices, forms and sidebars
        (8, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (40, 0.0, 60, 0.0, 50, 0.0, 0, 1, 0), (25, 0.1, 2, 1.0, 12, 0.0, 0, 1, 0),
        (4, 0.0, 80, 0.0, 90, 0.0, 1, 1, 0), (70, 0.0, 80, 0.0, 30, 0.0, 1, 1, 0), (1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 0),
        # footers and stray lines
        (9, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0), (3, 0.3, 5, 0.5, 0, 0.0, 0, 0, 0), (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
        (5, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0), (2, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0),
        # headings and paragraphs of marked articles, short ones and links included
        (9, 0.0, 8, 0.0, 60, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 1, 0.0, 1, 0, 1), (1, 0.0, 1, 0.0, 9, 0.0, 1, 0, 1),
        (80, 0.1, 1, 0.0, 50, 0.0, 1, 0, 1), (2, 1.0, 50, 0.0, 40, 0.0, 1, 0, 1), (30, 0.9, 40, 0.0, 2, 0.0, 1, 0, 1),
        (5, 0.0, 2, 1.0, 3, 1.0, 1, 0, 1), (120, 0.0, 90, 0.0, 9, 0.0, 1, 0, 1),
        # short ones of marked articles at the end of the page
        (3, 0.0, 60, 0.0, 0, 0.0, 1, 0, 1), (2, 0.0, 2, 0.0, 0, 0.0, 1, 0, 1),
        # short ones of marked articles before a list of links
        (12, 0.0, 45, 0.0, 3, 1.0, 1, 0, 1), (2, 0.0, 0, 0.0, 2, 1.0, 1, 0, 1),
        # paragraphs of pages that mark nothing
        (60, 0.0, 9, 0.0, 70, 0.0, 0, 0, 1), (45, 0.1, 50, 0.0, 40, 0.0, 0, 0, 1), (30, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1),
        (6, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1), (3, 0.0, 2, 1.0, 45, 0.0, 0, 0, 1), (90, 0.2, 80, 0.1, 4, 0.5, 0, 0, 1), (25, 0.0, 40, 0.0, 2, 1.0, 0, 0, 1), (12, 0.0, 45, 0.0, 60, 0.0, 0, 0, 1),
    ]
)


@dataclass(frozen=True)
class Node:
    """A leaf (``feature`` is None) or a split: ``low`` up to the limit, ``high`` above it."""

    share: float
    feature: int | None = None
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def fit_tree(rows: np.ndarray, labels: np.ndarray) -> Node:
    """A decision tree that splits by Gini impurity until its leaves are pure."""
    share = float(labels.mean())
    best = (len(labels) * share * (1 - share) - 1e-9, None, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            left = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            best = min(best, (left, feature, limit), key=lambda b: b[0])
    if best[1] is None:
        return Node(share)
    low = rows[:, best[1]] <= best[2]
    return Node(share, best[1], best[2], fit_tree(rows[low], labels[low]), fit_tree(rows[~low], labels[~low]))


def is_text(tree: Node, rows: np.ndarray) -> np.ndarray:
    """The tree's decision for each row of features."""
    if tree.feature is None:
        return np.full(len(rows), tree.share >= 0.5)
    low = rows[:, tree.feature] <= tree.limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = is_text(tree.low, rows[low]), is_text(tree.high, rows[~low])
    return out


@lru_cache(maxsize=1)
def block_tree() -> Node:
    return fit_tree(LABELLED[:, :-1], LABELLED[:, -1])


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """The blocks of a page in order: text, words, share of words in links, in an article, in something beside it.

    What surrounds the page's article is not beside it, whatever its name, and
    neither is a form or an element of a doubtful name, such as ``share-price``,
    that holds at least half of the page's words.
    """
    blocks: list[tuple[str, int, float, bool, bool]] = []
    forms: list[int] = []  # for each block the outermost form or doubtful element around it, 0 for none
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, bool, int]] = []  # name, in an article, beside it, outermost form
    opened: Counter[str] = Counter()  # names in open_tags
    in_link, marked, at = False, False, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            in_links = len(html.unescape(" ".join(linked)).split())
            _, article, aside, form = open_tags[-1] if open_tags else OUTSIDE
            blocks.append((text, words, min(1.0, in_links / words), article, aside))
            forms.append(form)
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            parts.append(" ")
        elif name not in INLINE or (not tag[2] and _named(name, tag[4], bool(open_tags) and open_tags[-1][1])):
            end_block()
            if tag[2]:
                _close(open_tags, opened, name)
            elif name not in VOID:
                if name == "p" and open_tags and open_tags[-1][0] == "p":
                    # A paragraph ends where the next one starts.
                    _close(open_tags, opened, name)
                _, article, aside, form = open_tags[-1] if open_tags else OUTSIDE
                if name == "main" or (name == "article" and not marked and ASIDE_TAGS.isdisjoint(t[0] for t in open_tags)):
                    marked = True
                    if not article:
                        open_tags = [(t[0], *OUTSIDE[1:]) for t in open_tags]
                        aside, form = False, 0
                named = _named(name, tag[4], article)
                beside = (name in ASIDE_TAGS and not (name == "header" and article)) or named == SURELY
                form = form or (tag.end() if name == "form" or named == PERHAPS else 0)
                open_tags.append((name, article or name in MAIN_TAGS, aside or beside, form))
                opened[name] += 1
        elif tag[2] and opened[name]:
            end_block()
            _close(open_tags, opened, name)
    add(page[at:])
    end_block()
    held = Counter()
    for block, form in zip(blocks, forms):
        held[form] += block[1]
    small = {form for form, words in held.items() if form and 2 * words < held.total()}
    return [(*block[:4], block[4] or form in small) for block, form in zip(blocks, forms)]


#: How surely a name tells that an element is beside the article; 0 is not at all.
PERHAPS, SURELY = 1, 2


def _named(name: str, attributes: str, article: bool) -> int:
    """How surely a class, id or role names something beside the article.

    A whole name, such as ``sidebar``, does; a part of one, such as ``share-price``,
    only perhaps, and not at all for a line of an article.  Of a whole page or
    article it tells the layout, and a header in an article is the article's own.
    """
    if "=" not in attributes or name in ("html", "body", "main", "article"):
        return 0
    names = LAYOUT.sub(" ", " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()).split()
    aside = ASIDE_NAMES - {"header"} if article else ASIDE_NAMES
    parts = {part for whole in names for part in re.split(r"[^a-z]+", whole)}
    if not aside.isdisjoint(names) or (name not in LINES and not COMMENTS.isdisjoint(parts)):
        return SURELY
    return 0 if aside.isdisjoint(parts) or (article and name in LINES) else PERHAPS


def _close(open_tags: list[tuple[str, bool, bool, int]], opened: Counter[str], name: str) -> None:
    """Closes the innermost open element of that name and all within it; a stray end tag closes nothing."""
    while opened[name]:
        closed = open_tags.pop()[0]
        opened[closed] -= 1
        if closed == name:
            return


def block_features(blocks: list[tuple[str, int, float, bool, bool]]) -> np.ndarray:
    own = np.array([(words, share) for _, words, share, _, _ in blocks], float).reshape(-1, 2)
    padded = np.pad(own, ((1, 1), (0, 0)))
    zones = np.array([(article, aside) for *_, article, aside in blocks], float).reshape(-1, 2)
    return np.hstack([own, padded[:-2], padded[2:], zones])


def main_text(page: str) -> str:
    """The text blocks of a page joined by a space; empty if none is main text."""
    blocks = text_blocks(page)
    keep = is_text(block_tree(), block_features(blocks))
    return " ".join(block[0] for block, kept in zip(blocks, keep) if kept)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with its HTML column replaced by ``main_text``.

    Null or empty HTML gives empty text; broken markup is read as far as it
    goes.  Rows keep their number, repeated ones too.
    """

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(main_text)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "main_text")]
    return pages.select(*others, extract(text_of(html_col)).alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every one of ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )
