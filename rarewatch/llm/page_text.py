"""Extracts the main text of web pages with boosted trees over the nodes of the page.

Each element gets features: how much text and link text its subtree holds, words of its tag, class and id
that name page furniture or content, its depth, and how it compares with its siblings. The trees
turn them into log-odds of being main text. The page is then decoded as a whole: an element is mixed,
kept or dropped; a kept one may hold dropped parts, but nothing inside a dropped one is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.sources.tables import read_table

# The rest of a tag. If a quote never closes, the tag ends at the next ">"; without any, at the end of the page. Nothing is
# tried twice, so the time stays linear in the length of the page.
REST = r"(?>(?:\"[^\"]*+\"|'[^']*+'|[^>\"']++)*+>|[^>]*+(?:>|\Z))"
PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|select|svg|iframe)\b{REST}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{REST})|<[!?][^>]*+(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br input".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "body": {"head"}}
# Words of tags, classes and ids that name page furniture, and those that name content.
FURNITURE = set(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies disclaimer footer form gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT = set("article articlebody body content entry main post story text".split())
N_FEATURES, FURNITURE_ABOVE = 13, 10


class Page:
    """Elements of a page in page order, and its text as (element, block, text)."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.names, self.texts = ["html"], [0], [set()], []
        open_nodes, block = [0], 0
        # By tag, where its open elements stand in open_nodes.
        places: dict[str, list[int]] = {}

        def open_node() -> None:
            places.setdefault(self.tags[-1], []).append(len(open_nodes))
            open_nodes.append(len(self.tags) - 1)

        def close_from(at: int) -> None:
            while len(open_nodes) > at:
                places[self.tags[open_nodes.pop()]].pop()

        for m in PIECE.finditer(html):
            if m["text"]:
                self.texts.append((open_nodes[-1], block, m["text"]))
                continue
            if not m["tag"]:
                continue
            tag = m["tag"].lower()
            block += tag not in INLINE
            if tag == "br":
                self.texts.append((open_nodes[-1], block, " "))
            elif m["end"]:
                if places.get(tag):
                    close_from(places[tag][-1])
            elif tag not in VOID and tag not in INLINE:
                ended = ENDS.get(tag, {"p"})
                while len(open_nodes) > 1 and self.tags[open_nodes[-1]] in ended:
                    close_from(len(open_nodes) - 1)
                self.tags.append(tag)
                self.parents.append(open_nodes[-1])
                words = " ".join(NAMES.findall(m["attributes"])).lower()
                self.names.append(set(re.split(r"[^a-z]+", words)) | {tag})
                open_node()
            elif tag == "a":
                self.tags.append("a")
                self.parents.append(open_nodes[-1])
                self.names.append(set())
                open_node()

    def features(self) -> np.ndarray:
        n = len(self.tags)
        parents = np.array(self.parents)
        own, links, depth, children = np.zeros(n), np.zeros(n), np.zeros(n), np.bincount(parents[1:], minlength=n)
        marks = np.zeros(n)
        for node, _, text in self.texts:
            size = len(text.strip())
            own[node] += size
            marks[node] += text.count(".") + text.count(",")
            if self.tags[node] == "a":
                links[node] += size
        whole, inside = own.copy(), np.ones(n)
        furniture = np.array([bool(x & FURNITURE) for x in self.names], float)
        content = np.array([bool(x & CONTENT) for x in self.names], float)
        furniture_above, content_above = furniture.copy(), content.copy()
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            whole[p] += whole[i]
            links[p] += links[i]
            marks[p] += marks[i]
            inside[p] += inside[i]
        for i in range(1, n):
            p = self.parents[i]
            depth[i] = depth[p] + 1
            furniture_above[i] = max(furniture_above[i], furniture_above[p])
            content_above[i] = max(content_above[i], content_above[p])
        return np.column_stack([
            np.log1p(whole), links / np.maximum(whole, 1), np.log1p(whole / inside), marks / np.maximum(whole, 1), whole / max(whole[0], 1), depth,
            children[parents], whole / np.maximum(whole[parents], 1), np.array([t == "p" for t in self.tags]), furniture, furniture_above, content, content_above,
        ])

    def kept(self, odds: np.ndarray) -> np.ndarray:
        """The elements of the best consistent choice: kept below mixed or kept, dropped below anything."""
        n = len(odds)
        mixed, keep, drop = np.full(n, -0.1), odds.copy(), -odds
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            mixed[p] += max(mixed[i], keep[i], drop[i])
            keep[p] += max(keep[i], drop[i])
            drop[p] += drop[i]
        state = np.zeros(n, np.int8)
        for i in range(1, n):
            options = ((mixed[i], keep[i], drop[i]), (-np.inf, keep[i], drop[i]), (-np.inf, -np.inf, drop[i]))[state[self.parents[i]]]
            state[i] = int(np.argmax(options))
        return state == 1

    def text(self, kept: np.ndarray) -> str:
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.texts:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        joined = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n\n".join(x for x in joined if x)

    def marked_content(self) -> np.ndarray:
        """Elements within an article or main element and outside page furniture."""
        inside, outside = np.zeros(len(self.tags), bool), np.zeros(len(self.tags), bool)
        for i, p in enumerate(self.parents):
            inside[i] = inside[p] or self.tags[i] in ("article", "main")
            outside[i] = outside[p] or (i > 0 and bool(self.names[i] & FURNITURE))
        return inside & ~outside


class BoostedTrees:
    """Gradient-boosted trees of one depth, with a logistic loss; all nodes of a level split on their best feature."""

    def __init__(self, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32) -> None:
        self.n_trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[list[np.ndarray], list[np.ndarray], np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
        total = np.zeros(len(y))
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve, leaf = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            features, cuts = [], []
            for level in range(self.depth):
                best, feature, cut = np.full(2**level, 1e-6), np.zeros(2**level, np.int64), np.full(2**level, np.inf)
                for f, edge in enumerate(edges):
                    place = leaf * self.bins + binned[:, f]
                    g, h = (np.bincount(place, w, 2**level * self.bins).reshape(-1, self.bins).cumsum(1) for w in (slope, curve))
                    left = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    at = left[:, : len(edge)].argmax(1) if len(edge) else np.zeros(2**level, np.int64)
                    gain = left[np.arange(2**level), at] if len(edge) else np.zeros(2**level)
                    better = gain > best
                    best[better], feature[better] = gain[better], f
                    if len(edge):
                        cut[better] = edge[at[better]]
                features.append(feature)
                cuts.append(cut)
                leaf = 2 * leaf + (x[np.arange(len(x)), feature[leaf]] > cut[leaf])
            value = self.rate * np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, curve, 2**self.depth) + 1)
            total += value[leaf]
            self.trees.append((features, cuts, value))
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for features, cuts, value in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, cut in zip(features, cuts):
                leaf = 2 * leaf + (x[rows, feature[leaf]] > cut[leaf])
            total += value[leaf]
        return total


def train_page_model(pages: DataFrame, html: str = "html", sample_pages: int = 600) -> BoostedTrees:
    """Trees fitted to at most sample_pages random, distinct pages that mark their main text with an article or main element.

    Half of the elements hide the words that name content, so pages without such names are judged by
    their text. Without a marked page, the trees fall back to long text with few links outside page furniture.
    """
    marked = pages.select(F.col(html).alias("html")).where(F.lower("html").rlike("<(article|main)[ >]")).withColumn("h", F.xxhash64("html"))
    # Hashes alone choose the sample, so no more than its own pages ever reach the driver.
    chosen = [r.h for r in marked.select("h").distinct().orderBy("h").limit(sample_pages).collect()]
    rows = marked.where(F.col("h") <= chosen[-1]).groupBy("h").agg(F.min("html").alias("html")).orderBy("h").collect() if chosen else []
    rng = np.random.default_rng(7)
    x, y = [], []
    for row in rows:
        page = Page(row.html)
        x.append(page.features())
        y.append(page.marked_content())
    if not x:
        x = [np.column_stack([rng.random((4000, N_FEATURES - 4)), rng.random((4000, 4)) < 0.5]) * np.array([8, 1, 6, 0.1, 1, 12, 9, 1, 1, 1, 1, 1, 1])]
        y = [(x[0][:, 0] > 3) & (x[0][:, 1] < 0.4) & (x[0][:, 10] == 0)]
    features = np.concatenate(x)
    features[rng.random(len(features)) < 0.5, -2:] = 0
    wanted = np.concatenate(y).astype(float)
    # Main text would not be wanted if it stood in page furniture, such as a reader's comment.
    moved = features[(wanted == 1) & (rng.random(len(wanted)) < 0.3)]
    moved[:, FURNITURE_ABOVE] = 1
    return BoostedTrees().fit(np.concatenate([features, moved]), np.concatenate([wanted, np.zeros(len(moved))]))


def page_texts(pages: DataFrame, model: BoostedTrees, html: str = "html") -> DataFrame:
    """pages without the html column and with ``text``: blocks joined by two line feeds, empty where a page has no main text.

    Null and empty pages have an empty text. Repeated rows are each returned.
    """
    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(column), 256):
            read = [Page(h or "") for h in column.iloc[at : at + 256]]
            features = [p.features() for p in read]
            odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum(list(map(len, features)))[:-1])
            out += [p.text(p.kept(o)) for p, o in zip(read, odds)]
        return pd.Series(out, dtype=object)

    return pages.withColumn("_text", main_text(F.col(html))).drop(html, "text").withColumnRenamed("_text", "text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, data_dir, "pages")
    found = page_texts(pages.select("page_id", "url", "html"), train_page_model(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
