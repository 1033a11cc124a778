"""Article extraction on held-out made-up pages and on odd ones."""

import itertools
import math

import pytest

from marketlake.llm import articles
from marketlake.llm.jobs import read
from marketlake.llm.page_layouts import Composer
from marketlake.llm.page_tree import PageTree, features


@pytest.fixture(scope="module")
def model(spark, mid_root):
    return articles.fit_articles(read(spark, mid_root, "pages"))


def test_held_out_pages(model):
    trees, scores = model
    composer = Composer([f"This is sentence {i} of another text, with some more words." for i in range(300)], seed=77)
    right = wanted = chosen = 0
    for _ in range(300):
        page = PageTree(composer.page())
        want, got = articles.labels(page), articles.choose(page.parents, articles.margins(trees, features(page, scores)).tolist())
        for node, text in page.pieces:
            size = len(text.strip())
            right, wanted, chosen = right + size * (want[node] and got[node]), wanted + size * want[node], chosen + size * got[node]
    assert right / wanted > 0.93 and right / chosen > 0.93


def test_choice_is_the_best_allowed_one():
    parents = [-1, 0, 1, 1, 0, 4]
    odds = [0.0, 9.0, -7.0, 3.0, -1.0, 8.0]
    allowed = {0: (0, 1), 1: (1, 2), 2: (2,)}

    def value(states):
        total = 0.0
        for node in range(1, len(parents)):
            above, own = states[parents[node]], states[node]
            if own not in allowed[above]:
                return -math.inf
            total += odds[node] * (own == 1) - articles.BORDER * (own != above)
        return total

    best = max(itertools.product((0, 1, 2), repeat=6), key=lambda states: value(states) if states[0] == 0 else -math.inf)
    assert articles.choose(parents, odds) == [state == 1 for state in best]


def test_markup_is_left_behind(spark, model):
    body = "<p>One&nbsp;&amp; two\n  <b>bo</b>ld.<p>Three<br>four, and a few more words to read here."
    frame = '<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Title of it</h1>{}</article><footer>&copy; us</footer></body></html>'
    rows = [(1, "u", frame.format(body + "<script>var x = '<p>no</p>';</script><!-- no -->")), (2, None, None), (3, "", ""), (3, "", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = pages.select("page_id", articles.article_column(*model)("html").alias("own")).collect()
    assert found[0].own == "Title of it One & two bold. Three four, and a few more words to read here."
    assert [r.own for r in found[1:]] == ["", "", ""]


def test_given_pages(spark, mid_root):
    pages = read(spark, mid_root, "pages")
    found = articles.extract_articles(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = found.collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) for r in rows)
    assert articles.extract_articles(pages.limit(0)).count() == 0


def test_every_kind_of_block_stays(model):
    """A page written by hand whose article has lists, a table, a nested section and a caption."""
    sentence = "The {} of these sentences stands in the article, and it has to stay there."
    blocks = [
        "<p>{}</p>", "<p class='lead'>{}</p>", "<ol><li>{}</li><li>{}</li></ol>", "<ul><li>{}</li><li>{}</li></ul>",
        "<section><h2>{}</h2><p>{}</p></section>", "<table><tr><td>{}</td><td>{}</td></tr></table>",
        "<figure><img src='x'><figcaption>{}</figcaption></figure>", "<blockquote>{}</blockquote>", "<p>{}</p>",
    ]
    texts = [sentence.format(word) for word in "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth last".split()]
    menu = "<nav class='menu'><ul>" + "<li><a href='/'>Home</a></li>" * 6 + "</ul></nav>"
    body = "".join(blocks).format(*texts)
    page = PageTree(f"<html><body>{menu}<article><h1>Title</h1>{body}</article><footer>&copy; Us</footer></body></html>")
    trees, scores = model
    chosen = articles.choose(page.parents, articles.margins(trees, features(page, scores)).tolist())
    assert articles.article_text(page, chosen) == " ".join(["Title", *texts])


def test_given_pages_give_their_article_element(model, spark, mid_root):
    """All given pages keep their text in one element; what other parts stand inside it have their own elements."""
    trees, scores = model
    for row in read(spark, mid_root, "pages").collect():
        page = PageTree(row.html or "")
        inside = []
        for node, parent in enumerate(page.parents):
            inside.append(page.tags[node] == "article" or (parent >= 0 and inside[parent] and page.tags[node] not in ("nav", "aside", "form", "footer")))
        chosen = articles.choose(page.parents, articles.margins(trees, features(page, scores)).tolist())
        assert articles.article_text(page, chosen) == articles.article_text(page, inside), row.page_id
