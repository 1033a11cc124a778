"""Made-up page layouts that teach the article model what menus, adverts or comments look like.

Crawled pages say nothing about which of their elements is the article, so the
model learns from pages composed here: texts from the corpus are put into
frames of many kinds. The article's element is marked ``data-main``, and every
other part ``data-part``, also where it stands inside the article.
"""

from __future__ import annotations

import html
from random import Random

#: Elements and attribute words that sites commonly use for each part of a page.
PARTS = {
    "menu": ("nav div ul", "nav menu navbar navigation topnav breadcrumb breadcrumbs links"),
    "banner": ("header div", "header masthead banner branding top logo hero"),
    "sidebar": ("aside div section", "sidebar side widget rail related recommended popular trending more tags"),
    "notice": ("div section p", "cookie notice consent alert banner popup gdpr modal paywall message"),
    "advert": ("div aside ins p", "ad ads advert advertisement sponsor sponsored promo promotion adslot"),
    "form": ("form div", "newsletter subscribe signup search login form contact"),
    "footer": ("footer div", "footer bottom copyright legal colophon foot"),
    "comments": ("section div ol", "comments comment commentlist replies reply respond discussion disqus responses"),
    "share": ("div ul", "share social sharing buttons toolbar author byline meta"),
}
#: Elements that group blocks inside an article, with the attribute words they and their blocks may have.
GROUPS = ("section div figure", "section chapter part intro lead text paragraph body figure caption summary")
ARTICLE = ("article article article main div div section td", "article content post entry story main body text page")
PART = " data-part"
LABELS = "Home About Contact News Search Next Previous Login Subscribe Share Reply Archive Privacy Terms Help Blog".split()


class Composer:
    """Composes pages from a pool of sentences."""

    def __init__(self, sentences: list[str], seed: int) -> None:
        self.random, self.sentences = Random(seed), [html.escape(s, quote=False) for s in sentences]

    def text(self, least: int, most: int) -> str:
        return " ".join(self.random.choices(self.sentences, k=self.random.randint(least, most)))

    def short(self) -> str:
        if self.random.random() < 0.5:
            return self.random.choice(LABELS)
        return " ".join(self.random.choice(self.sentences).split()[: self.random.randint(1, 4)])

    def wrap(self, part: tuple[str, str], inner: str, extra: str = "") -> str:
        tags, words = (choice.split() for choice in part)
        tag, attribute = self.random.choice(tags), ""
        if tag in ("div", "td", "section", "p", "ul") or self.random.random() < 0.4:
            chosen = "-".join(self.random.sample(words, self.random.randint(1, 2)))
            if self.random.random() < 0.85:
                attribute = f' {self.random.choice(["class", "class", "id"])}="{chosen}"'
        return f"<{tag}{extra}{attribute}>{inner}</{tag}>"

    def link_list(self) -> str:
        items = "".join(f'<li><a href="#">{self.short()}</a></li>' for _ in range(self.random.randint(3, 12)))
        return f"<ul>{items}</ul>"

    def part(self, name: str) -> str:
        if name in ("menu", "share"):
            return self.wrap(PARTS[name], self.link_list(), PART)
        if name == "sidebar":
            head = f"<h3>{self.short()}</h3>"
            return self.wrap(PARTS[name], head + (self.link_list() if self.random.random() < 0.7 else f"<p>{self.text(1, 3)}</p>"), PART)
        if name == "form":
            return self.wrap(PARTS[name], f'<label>{self.text(1, 1)}</label><input name="q"><button>{self.short()}</button>', PART)
        if name == "comments":
            replies = "".join(
                self.wrap(("div li", PARTS[name][1]), f"<b>{self.short()}</b><p>{self.text(1, 5)}</p>")
                for _ in range(self.random.randint(1, 6))
            )
            return self.wrap(PARTS[name], f"<h3>{self.short()}</h3>{replies}", PART)
        if name == "footer":
            return self.wrap(PARTS[name], f"&copy; {self.short()} &middot; {self.text(1, 2)}", PART)
        return self.wrap(PARTS[name], self.text(1, 2) if self.random.random() < 0.6 else f"<p>{self.text(1, 3)}</p>", PART)

    def several(self, least: int, most: int, block) -> str:
        return "".join(block() for _ in range(self.random.randint(least, most)))

    def block(self, grouped: bool = False) -> str:
        """One block of an article; ``grouped`` ones hold no further groups."""
        kind = self.random.random()
        if kind < 0.08:
            return f"<h2>{self.short()}</h2>"
        if kind < 0.16:
            tag = self.random.choice(["ul", "ol"])
            return f"<{tag}>{self.several(2, 6, lambda: f'<li>{self.text(1, 2)}</li>')}</{tag}>"
        if kind < 0.19:
            return f"<blockquote>{self.text(1, 2)}</blockquote>"
        if kind < 0.22:
            row = lambda: f"<tr>{self.several(2, 3, lambda: f'<td>{self.short()}</td>')}</tr>"
            return f"<table>{self.several(2, 5, row)}</table>"
        if kind < 0.32:
            return f"<p><b>{self.text(1, 3)}<br>"
        if kind < 0.36:
            return self.wrap(("p", GROUPS[1]), self.text(1, 8))
        if kind < 0.38:
            return f'<figure><img src="#"><figcaption>{self.text(1, 1)}</figcaption></figure>'
        if kind < 0.44 and not grouped:
            return self.wrap(GROUPS, self.several(1, 4, lambda: self.block(True)))
        return f"<p>{self.text(1, 8)}</p>"

    def article(self) -> str:
        blocks = [f"<h1>{self.text(1, 1)}</h1>"] if self.random.random() < 0.8 else []
        blocks += [self.block() for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 12]))]
        for name in self.random.sample(["advert", "share", "form", "comments", "sidebar"], self.random.choice([0, 0, 1, 2])):
            at = len(blocks) if name == "comments" else self.random.randint(0, len(blocks))
            blocks.insert(at, self.part(name))
        return self.wrap(ARTICLE, "".join(blocks), " data-main")

    def page(self) -> str:
        before = [n for n in ("banner", "notice", "menu", "advert", "form") if self.random.random() < 0.5]
        after = [n for n in ("comments", "sidebar", "advert", "notice", "form", "footer") if self.random.random() < 0.5]
        self.random.shuffle(before)
        body = [self.part(n) for n in before] + [self.article()] + [self.part(n) for n in after]
        for _ in range(self.random.choice([0, 0, 1, 2])):
            start = self.random.randint(0, len(body) - 1)
            body[start:] = [f'<div class="{self.random.choice(["wrapper", "container", "row", "site", "layout"])}">{"".join(body[start:])}</div>']
        title = f"<title>{self.text(1, 1)}</title><style>p{{margin:0}}</style>"
        return f'<!DOCTYPE html><html lang="en"><head>{title}</head><body>{"".join(body)}</body></html>'
