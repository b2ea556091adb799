"""Main-text extraction with a graphical model over a page's element tree.

Every block element and text block is article or not.  Its own features pull
it one way, and potentials between parent and child pull them together.
Sum-product message passing, from the leaves up and from the page down, gives
each text block its exact probability of being article.  The weights are
fitted on labelled pages by gradient ascent on their likelihood.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from loanwise.llm.page_samples import labelled_pages
from loanwise.llm.page_tree import Node, PageTree


def _softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


class ContentModel:
    """Feature weights, and for each kind of child how strongly it agrees with its parent."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}

    @staticmethod
    def _bond(node: Node) -> str:
        return "bond:text" if node.text else "bond:element"

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[float]]:
        """Each node's probability of being article, and of being as its parent is.

        Messages are log odds.  With ``bond`` the weight of equal labels, a
        neighbour with log odds ``x`` sends
        ``log((1 + e^(x + bond)) / (e^bond + e^x))``.
        """
        weights = self.weights
        up = [sum(weights.get(f, 0.0) for f in n.features) for n in nodes]
        bonds = [weights.get(self._bond(n), 0.0) for n in nodes]

        def message(odds: float, bond: float) -> float:
            return _softplus(odds + bond) - _softplus(odds - bond) - bond

        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            sent[i] = message(up[i], bonds[i])
            up[nodes[i].parent] += sent[i]
        belief, same = up[:], [1.0] * len(nodes)
        for i in range(1, len(nodes)):
            above = belief[nodes[i].parent] - sent[i]
            belief[i] = up[i] + message(above, bonds[i])
            apart = max(above, up[i]) + _softplus(-abs(above - up[i]))
            same[i] = _sigmoid(bonds[i] + _softplus(above + up[i]) - apart)
        return [_sigmoid(b) for b in belief], same

    def fit(self, pages: list[str], rounds: int = 60, rate: float = 2.0) -> ContentModel:
        """Raise the likelihood of labelled pages, whose article elements carry ``data-article``.

        An element without text of its own counts as article if most of the
        text in it is.
        """
        trees = [PageTree(page).nodes for page in pages]
        labels = [_labels(nodes) for nodes in trees]
        count: dict[str, int] = defaultdict(int)
        for nodes in trees:
            for node in nodes:
                for name in (*node.features, self._bond(node)):
                    count[name] += 1
        for _ in range(rounds):
            slope: dict[str, float] = defaultdict(float)
            for nodes, label in zip(trees, labels, strict=True):
                article, same = self.marginals(nodes)
                for i, node in enumerate(nodes):
                    for name in node.features:
                        slope[name] += label[i] - article[i]
                    if i:
                        slope[self._bond(node)] += (label[i] == label[node.parent]) - same[i]
            for name, total in slope.items():
                # A rare feature moves no faster than its evidence allows.
                self.weights[name] = self.weights.get(name, 0.0) + rate * total / (count[name] + 5)
        return self

    def main_text(self, html: str | None) -> str:
        """The article's text blocks in page order, one per line; empty if there are none."""
        nodes = PageTree(html).nodes
        article, _ = self.marginals(nodes)
        return "\n".join(n.text for n, p in zip(nodes, article, strict=True) if n.text and p >= 0.5)


def _labels(nodes: list[Node]) -> list[bool]:
    balance = [(1 if n.marked else -1) * len(n.text) for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        balance[nodes[i].parent] += balance[i]
    return [b > 0 for b in balance]


@cache
def default_model() -> ContentModel:
    """The model fitted on the library's own labelled pages."""
    return ContentModel().fit(labelled_pages())


def extract_pages(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row, from its whole ``html``.

    A null or empty page has an empty text.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(model.main_text, na_action=None)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": text.astype(object), "n_chars": text.map(len).astype("int64")})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def page_text_query(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{location}/pages.parquet"), default_model())
