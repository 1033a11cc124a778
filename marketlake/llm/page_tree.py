"""Parse HTML into a tree of elements with the measures that tell an article from what surrounds it."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay within a line of text; all others end the block before them.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements whose end tag may be missing, with what ends them when it opens.
ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
    "head": frozenset(["body"]),
}
#: An open element is not ended from inside one of these.
FENCES = frozenset("article aside blockquote body div dl footer form header li main nav ol section table td ul".split())
UNSEEN = frozenset("script style template noscript iframe svg".split())
#: Elements around everything, which say nothing about what they hold.
FRAME = frozenset(["html", "body"])
TOKEN = re.compile(r"[a-z]+")
FEATURES = 17


class PageTree(HTMLParser):
    """Elements of one page in page order, and its text in pieces that know their element."""

    def __init__(self, source: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.tokens, self.marks = [-1], ["#page"], [()], [""]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.feed(source)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if tag in ENDED_BY.get(name, ()):
                del self.open[at:]
                break
            if name in FENCES:
                break
        node = len(self.tags)
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        named = [v for k, v in attrs if k in ("class", "id", "role") and v] if attrs else ()
        self.tokens.append(tuple(TOKEN.findall(" ".join(named).lower())) if named else ())
        self.marks.append(next((k for k, _ in attrs if k in ("data-main", "data-part")), "") if attrs else "")
        if tag not in INLINE:
            self.pieces.append((node, " "))
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name == tag:
                del self.open[at:]
                break
            if name in FENCES and tag not in FENCES:
                break
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] not in UNSEEN:
            self.pieces.append((self.open[-1], data))


def features(page: PageTree, scores: dict[str, float]) -> np.ndarray:
    """One row of measures per element. ``scores`` says how typical tags and attribute words are of articles."""
    parents, count = page.parents, len(page.tags)
    own, stops, linked = [0] * count, [0] * count, [0] * count
    for node, text in page.pieces:
        if text != " ":
            own[node] += len(text)
            stops[node] += text.count(".") + text.count(",")
    children, below, depth = [0] * count, [1] * count, [0] * count
    chars, tag_score, word_score = own[:], [0.0] * count, [0.0] * count
    worst, best = [0.0] * count, [0.0] * count
    place, same_tag = [0] * count, {}
    for node in range(1, count):
        parent, tag = parents[node], page.tags[node]
        depth[node] = depth[parent] + 1
        place[node] = children[parent]
        children[parent] += 1
        same_tag[parent, tag] = same_tag.get((parent, tag), 0) + 1
        tag_score[node] = scores.get(tag, 0.0)
        words = [scores.get("." + word, 0.0) for word in page.tokens[node]]
        word_score[node] = max(words, key=abs, default=0.0)
        if tag not in FRAME:
            worst[node] = min(worst[parent], tag_score[node], word_score[node])
            best[node] = max(best[parent], tag_score[node], word_score[node])
    for node in range(count - 1, 0, -1):
        parent = parents[node]
        if page.tags[node] == "a":
            linked[node] = chars[node]
        chars[parent] += chars[node]
        stops[parent] += stops[node]
        linked[parent] += linked[node]
        below[parent] += below[node]
    total = chars[0] or 1
    rows = np.empty((count, FEATURES))
    for node in range(count):
        parent, size = max(parents[node], 0), chars[node]
        beside = children[parent] or 1
        rows[node] = (
            depth[node],
            math.log1p(size),
            math.log1p(own[node]),
            linked[node] / (size or 1),
            size / below[node],
            size / total,
            stops[node] / (size or 1),
            children[node],
            beside,
            same_tag.get((parent, page.tags[node]), 1) / beside,
            place[node] / beside,
            math.log1p((chars[parent] - size) / beside),
            tag_score[node],
            word_score[node],
            worst[node],
            best[node],
            math.log1p(below[node]),
        )
    return rows
