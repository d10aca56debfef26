from shelfspark.llm.labelled_pages import NAMES, labelled_pages
from shelfspark.llm.main_text import extract_main_text
from shelfspark.llm.page_tree import TreeModel, labelled_tree, learn, parse

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class=site-header><h1>No</h1></header><nav><ul><li><a href="/a">no</a><li>no</ul></nav><div class="cookie-notice">no</div>
<article><h1>A &amp; B</h1><p>One<br>two &nbsp; <b>th</b>ree<p>Four <!-- no --> <a href=x title="a>b">five</a>
<aside class="related"><p>no</p></aside><form><p>no<input></form><ul><li>Six<li>Seven</ul>
<div class="comments"><h3>no</h3><p>no</p></div></article><div class="sidebar"><p>no</p></div><footer><p>&copy; no</footer>"""


def test_article_is_told_from_the_rest(table):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<p>" * 20_000), (1, "u", PAGE)]
    got = extract_main_text(table(rows, "page_id long, url string, html string")).collect()
    text = "A & B\nOne two three\nFour five\nSix\nSeven"
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in got] == [
        (1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (None, "u", "", 0), (1, "u", text, len(text))]
    assert extract_main_text(table([], "page_id long, url string, html string")).count() == 0


def test_unseen_labelled_pages():
    model, right, pages = learn(labelled_pages(), NAMES), 0, labelled_pages(200, seed=77)
    for html in pages:
        page = labelled_tree(html, NAMES)
        chance, _ = model.marginals(page)
        right += all((chance[i] > 0.5) == page.labels[i] for i, _ in page.runs)
    assert right >= 0.95 * len(pages)


def test_marginals_are_exact():
    """Against a sum over all labellings of a small page."""
    from itertools import product
    from math import exp

    page = parse("<div class=a><p>x</p><ul><li>y</ul></div><nav>z</nav>")
    model = TreeModel({"tag=div": 0.7, "name=a": -0.2, "tag=p": 1.1, "tag=nav": -2.0}, [[[0.5, -0.3], [0.1, 0.9]], [[0.2, 0.4], [-0.6, 0.3]]])
    n = len(page.parents)
    total, yes = 0.0, [0.0] * n
    for labels in product((0, 1), repeat=n):
        weight = sum(model.weights.get(f, 0) for own, y in zip(page.features, labels, strict=True) if y for f in own)
        weight += sum(model.pairs[page.telling[i]][labels[page.parents[i]]][labels[i]] for i in range(1, n))
        total += exp(weight)
        yes = [s + y * exp(weight) for s, y in zip(yes, labels, strict=True)]
    chance, _ = model.marginals(page)
    assert all(abs(c - s / total) < 1e-9 for c, s in zip(chance, yes, strict=True))


def test_icons_and_open_elements_hide_only_themselves():
    def text(html):
        return " ".join(run for _, run in parse(html).runs)

    for icon in ('<svg class="i"/>', "<math />", "<button>", "<object data=x>", "<canvas>", "<button-bar>", "<svg><title/><svg>no</svg>no</svg>",
                 "<SVG><style/><path/></SVG>", "<script>'<button>'</script>"):
        assert text(f"<p>one {icon}two<p>three <button>no</button><svg>no</svg> <canvas>no</canvas>four") == "one two three four"
    assert text("<p>one<script>var a = 1;<p>no") == "one"
