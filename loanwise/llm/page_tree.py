"""HTML pages as small trees of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that don't break a text into blocks.
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
UNSEEN = {"head", "noscript", "script", "style", "svg", "template", "title"}
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key closes an open element of the value that holds it.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# Any other start tag ends an open head, whose end tag may be left out.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())

SENTENCE_END = re.compile(r"[.!?…](?:\s|$)")

# Words in class, id and role, by the kind of block they tend to name.
NAMES = {
    "article": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination tabs toc topbar",
    "head": "banner branding header masthead",
    "foot": "bottom colophon contentinfo copyright footer legal",
    "side": "aside complementary more popular rail recommended related sidebar trending widget",
    "advert": "ad ads advert advertisement promo promoted sponsor sponsored",
    "notice": "alert banner consent cookie cookies gdpr message modal notice notification overlay popup",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "share": "author byline meta share sharing social tags",
}
KIND_OF = {}
for _kind, _words in NAMES.items():
    for _word in _words.split():
        KIND_OF.setdefault(_word, []).append(_kind)


@dataclass
class Node:
    """A block element, or one block of text (``tag`` is ``#text``)."""

    tag: str
    parent: int
    features: list[str] = field(default_factory=list)
    text: str = ""
    marked: bool = False


class PageTree(HTMLParser):
    """Parses a page into ``nodes``; parents come before their children.

    Character references are decoded and white space in a block becomes one
    space.  Missing end tags, and end tags without a start, are tolerated.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1)]
        self.open = [0]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.links = self.linked = self.unseen = 0
        # "<![if ...]>" isn't HTML; without the bracket it is read as a comment.
        self.feed(re.sub(r"<!\[(?!CDATA\[)", "<!", html or ""))
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            words = text.count(" ") + 1
            features = ["text", f"words:{min(words.bit_length(), 6)}",
                        f"sentences:{min(len(SENTENCE_END.findall(text)), 3)}",
                        f"linked:{min(3, 4 * self.linked // len(text))}"]
            parent = self.nodes[self.open[-1]]
            features.append(f"in:{parent.tag}")
            self.nodes.append(Node("#text", self.open[-1], features, text, parent.marked))
        self.pieces, self.linked = [], 0

    def close_down_to(self, tags: set[str], barrier: set[str]) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                if any(self.nodes[n].tag in UNSEEN for n in self.open[depth:]):
                    self.unseen -= sum(self.nodes[n].tag in UNSEEN for n in self.open[depth:])
                self.open_tags.subtract(self.nodes[n].tag for n in self.open[depth:])
                del self.open[depth:]
                return
            if tag in barrier:
                return

    def end_head(self) -> None:
        if self.nodes[self.open[-1]].tag == "head":
            self.end_block()
            self.close_down_to({"head"}, set())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        self.end_block()
        self.links = 0
        if tag in EMPTY:
            return
        self.close_down_to({"p"}, {"table", "td", "button"})
        if tag in CLOSES:
            self.close_down_to(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        found = dict(attrs)
        names = " ".join(filter(None, (found.get("class"), found.get("id"), found.get("role"))))
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
        features = [f"tag:{tag}", *sorted({f"named:{kind}" for w in words for kind in KIND_OF.get(w, ())})]
        self.nodes.append(Node(tag, self.open[-1], features, marked="data-article" in found))
        self.open.append(len(self.nodes) - 1)
        self.open_tags[tag] += 1
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in INLINE:
            self.end_block()
            self.close_down_to({tag}, set())

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.pieces.append(data)
            self.linked += len(data.strip()) * self.links
