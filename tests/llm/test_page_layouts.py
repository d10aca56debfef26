"""Pages written by hand in layouts that the labelled pages don't have. Texts are made up."""

import time

import pytest

from shelfspark.llm.labelled_pages import NAMES, labelled_pages
from shelfspark.llm.page_tree import learn

LONG = "The reading room opens at nine and closes when the last reader has gone home. On market days it opens earlier, because many families come in with the first bus."
MORE = "Children may borrow five books at a time. Nobody counts the days, but most books return within a month, often with a drawing between the pages."
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'

LAYOUTS = {
    "one paragraph": ("<p>One only.</p>", "One only."),
    "plain text": ("Just a line of text.", "Just a line of text."),
    "loose text in the body": (f"<html><body>{LONG}<br>{MORE}</body></html>", f"{LONG} {MORE}"),
    "encyclopedia": (f'<body><div id="mw-head"><ul><li>{LINKS}</li></ul></div><h1 id="firstHeading">Reading room</h1><div id="bodyContent">'
                     f'<div class="mw-parser-output"><p>{LONG}</p><h2>Rules</h2><p>{MORE}</p></div></div><div id="footer"><p>All rights reserved.</p></div>',
                     f"Reading room\n{LONG}\nRules\n{MORE}"),
    "header inside the article": (f'<nav>{LINKS}</nav><article><header><h1>A new room</h1><p>{MORE}</p></header><p class="top">{LONG}</p>'
                                  f'<div class="message">{MORE}</div></article><footer>Contact</footer>', f"A new room\n{MORE}\n{LONG}\n{MORE}"),
    "question page": (f'<div class="topbar">{LINKS}</div><div id="question"><h1>When does it open?</h1><div class="post-text"><p>{MORE}</p></div></div>'
                      f'<div id="answers"><div class="answer"><div class="post-text"><p>{LONG}</p></div></div></div>'
                      f'<div class="comments"><p>Thanks, that helped me.</p></div>', f"When does it open?\n{MORE}\n{LONG}"),
    "table layout": (f'<table width=100%><tr><td width=150>{LINKS}</td><td><font size=2><b>News</b><p>{LONG}<p>{MORE}</font></td></tr></table>', f"News\n{LONG}\n{MORE}"),
    "handbook": (f'<div class="related" role="navigation"><ul><li>{LINKS}</li></ul></div><div class="document"><div class="bodywrapper"><div class="body" role="main">'
                 f'<section id="opening"><h1>Opening</h1><p>{LONG}</p><pre>open --at nine</pre></section></div></div></div>'
                 f'<div class="footer">Made by hand.</div>', f"Opening\n{LONG}\nopen --at nine"),
    "generated class names": (f'<div class="css-1q8"><div class="css-77a">{LINKS}</div><div class="css-x0"><h1 class="css-9">Rooms</h1><div class="css-p1">{LONG}</div>'
                              f'<div class="css-p1">{MORE}</div></div></div>', f"Rooms\n{LONG}\n{MORE}"),
    "letter in a pre element": (f"<body>{LINKS}<hr><pre>{LONG}\n\n{MORE}</pre></body>", f"{LONG} {MORE}"),
    "list of steps": (f'<header>{LINKS}</header><div class="recipe"><h1>Mend a book</h1><p>{LONG}</p><ol><li>Warm the glue.</li><li>Press the back.</li></ol></div>'
                      f'<div class="newsletter"><p>Get our letter every week.</p></div>', f"Mend a book\n{LONG}\nWarm the glue.\nPress the back."),
    "sections without a wrapper": (f'<nav>{LINKS}</nav><section><h2>Room</h2><p>{LONG}</p></section><section><h2>Books</h2><p>{MORE}</p></section><footer>Imprint</footer>',
                                   f"Room\n{LONG}\nBooks\n{MORE}"),
    "text without spaces": (f'<div id="nav">{LINKS}</div><div class="zw"><h1>阅览室</h1><p>{"阅览室九点开门，最后一位读者回家后关门。" * 3}</p></div>',
                            f'阅览室\n{"阅览室九点开门，最后一位读者回家后关门。" * 3}'),
}


@pytest.fixture(scope="module")
def model():
    return learn(labelled_pages(), NAMES)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_kept_whole(model, layout):
    html, text = LAYOUTS[layout]
    assert model.main_text(html) == text


@pytest.mark.parametrize("piece", ["<a ", '<p x="', "<svg ", '<p "x>" ', "<!", "<script ", "<div>", "</div>", "<blockquote><dt><li>", "&", "<td class='", "<svg \"x>\" "])
def test_time_grows_with_the_page(model, piece):
    def seconds(size):
        begin = time.perf_counter()
        model.main_text(piece * (size // len(piece)) + "/>")
        return time.perf_counter() - begin

    small = seconds(200_000)
    assert seconds(1_600_000) < 20 * small + 1
