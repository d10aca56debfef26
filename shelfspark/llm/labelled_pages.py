"""Labelled pages to learn from, composed of common page conventions.

Each page puts an article into one of several frames and surrounds or interrupts
it with other parts. ``data-main`` says whether an element is part of the main
text; it holds for everything inside. Words mean nothing, but texts have lengths
and sentences as such parts have them.
"""

from __future__ import annotations

import re
from random import Random

#: Class words of parts that are not the article, by what they are. Words that occur
#: on paragraphs as well, such as top or message, are left out: they say nothing.
OTHER_PARTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs topbar skip",
    "header": "header masthead banner logo branding site-header",
    "footer": "footer site-footer copyright colophon legal imprint",
    "sidebar": "sidebar aside widget widgets rail related recommended popular trending tags archive more-stories",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe paywall disclaimer toast",
    "advert": "ad ads advert advertisement adbox sponsor sponsored promo promotion banner-ad commercial teaser",
    "form": "form search login signup contact feedback poll survey",
    "comments": "comment comments comment-list respond reply replies discussion disqus reader-comments reactions responses",
    "share": "share sharing social follow print-button rating author-box byline-links",
}
#: Elements these parts come in; the first is as usual as the others together.
OTHER_TAGS = {"menu": "nav div ul", "header": "header div", "footer": "footer div", "sidebar": "aside div section",
              "notice": "div section aside p", "advert": "div aside section p", "form": "form div", "comments": "section div ol aside",
              "share": "div ul aside"}
#: Elements and class words that hold an article.
ARTICLES = ("article", "article", "article", "main", 'div class="content"', 'div id="content"', 'div class="article-body"',
            'div class="post"', 'div class="entry-content"', 'div id="main"', 'section class="story"', 'div class="text"',
            'div role="main"', 'article class="post"', 'div class="main-content"', 'div class="post-content"', 'div class="article"')
WRAPPERS = ("", "", 'div class="wrapper"', 'div class="container"', 'div id="page"', "div", 'div class="row"', 'div id="site"')


#: All class words that say something, in singular.
NAMES = frozenset(word.removesuffix("s") for word in re.findall(
    "[a-z]+", " ".join([*OTHER_PARTS.values(), *(a.partition("=")[2] for a in (*ARTICLES, *WRAPPERS))])))


def labelled_pages(n: int = 1000, seed: int = 5) -> list[str]:
    """n different pages, always the same for the same seed."""
    rng = Random(seed)

    def phrase(most: int = 6) -> str:
        return " ".join("words" for _ in range(rng.randint(1, most)))

    def sentences(most: int) -> str:
        return " ".join(phrase(18) + rng.choice("...?!") for _ in range(rng.randint(1, most)))

    def words() -> str:
        return sentences(6) if rng.random() < 0.8 else phrase(12)

    def inside(tag: str, body: str, mark: str = "") -> str:
        return f"<{tag}{mark}>{body}</{tag.split()[0]}>" if tag else body

    def other(kind: str) -> str:
        tags = OTHER_TAGS[kind].split()
        tag = tags[0] if rng.random() < 0.5 else rng.choice(tags)
        # An element that speaks for itself may do without a class.
        plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        name = "" if plain else f' {rng.choice(("class", "class", "id"))}="{rng.choice(OTHER_PARTS[kind].split())}"'
        if kind == "menu" and rng.random() < 0.3:  # links alone may have to tell
            tag, name = rng.choice(("div", "ul", "table")), ""
        links = "".join(f"<li><a href=x>{phrase()}</a></li>" for _ in range(rng.randint(2, 6)))
        said = sentences(3) if rng.random() < 0.6 else phrase(9)
        if tag in ("ul", "ol"):
            body = links if kind != "comments" else "".join(f"<li><p>{sentences(3)}</p></li>" for _ in range(3))
        elif kind == "menu":
            loose = re.sub("</?li>", " ", links)
            body = f"<tr><td>{loose}</td></tr>" if tag == "table" else rng.choice((f"<ul>{links}</ul>", loose))
        elif tag == "p":
            body = said
        else:
            body = rng.choice((said, f"<p>{said}</p>", f"<h3>{phrase()}</h3><p>{said}</p><p>{sentences(4)}</p>",
                               f"<h2>{phrase()}</h2><ul>{links}</ul>", f"<div><p>{said}</p></div>", f"<h1>{phrase()}</h1>"
                               if kind == "header" else f"<div>{said}</div>"))
        return inside(tag + name, body, ' data-main="0"')

    def block() -> str:
        items = "".join(f"<li>{words()}</li>" for _ in range(rng.randint(1, 4)))
        return rng.choice((*[f"<p>{words()}</p>"] * 6, f"<h2>{phrase()}</h2>", f"<h3>{phrase()}</h3>", f"<ul>{items}</ul>", f"<ol>{items}</ol>",
                           f"<blockquote><p>{words()}</p></blockquote>", f"<pre>{words()}</pre>", f"<div>{words()}</div>",
                           f"<div><p>{words()}</p></div>", f"<section><h2>{phrase()}</h2><p>{words()}</p></section>",
                           f'<p><a href="x">{phrase()}</a></p>', f"<table><tr><th>{phrase()}</th><td>{words()}</td></tr></table>",
                           f"<figure><figcaption>{words()}</figcaption></figure>"))

    def marked(blocks: list[str]) -> str:
        """Blocks of an article without an element of its own."""
        return "".join(b if "data-main" in b else b.replace(">", ' data-main="1">', 1) for b in blocks)

    pages = []
    for _ in range(n):
        if rng.random() < 0.15:  # a text with little or nothing around it
            body = rng.choice((words(), words(), sentences(6), f"<p>{words()}</p>", f"<p>{phrase()}</p>", f"<h1>{phrase()}</h1>{words()}"))
            menu = other("menu") if rng.random() < 0.3 else ""
            pages.append(rng.choice(("{}", "<html><body>{}</body></html>", "<body><div>{}</div></body>")).format(menu + body))
            continue
        if rng.random() < 0.03:  # links stand loose before the text
            links = " ".join(f"<a href=x>{phrase()}</a>" for _ in range(rng.randint(2, 6)))
            pages.append(f'<body data-main="0">{links}<hr>{marked([block() for _ in range(rng.randint(1, 5))])}</body>')
            continue
        title = f"<h1>{phrase(9)}</h1>"
        if rng.random() < 0.2:
            title = f"<header>{title}{rng.choice(('', f'<p>{words()}</p>'))}</header>"
        blocks = [title] * (rng.random() < 0.8) + [block() for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.15:  # all paragraphs are plain boxes
            blocks = [re.sub(r"(</?)p(?=>)", r"\1div", b) for b in blocks]
        for kind in rng.sample(("advert", "share", "notice", "comments", "sidebar", "form", "menu"), rng.choice((0, 0, 1, 2))):
            blocks.insert(rng.randint(1, len(blocks)), other(kind))
        if blocks[0].startswith("<header><h1"):
            body = inside(rng.choice(("article", "main")), "".join(blocks), ' data-main="1"')
        elif (form := rng.random()) < 0.65:
            body = inside(rng.choice(ARTICLES), "".join(blocks), ' data-main="1"')
        elif form < 0.85:  # an element that says nothing
            body = inside(rng.choice(("div", "div", "td", "section")), "".join(blocks), ' data-main="1"')
            if body.startswith("<td"):
                menu = " ".join(f"<a href=x>{phrase()}</a>" for _ in range(rng.randint(2, 6)))
                body = f"<table><tr>{rng.choice(('', inside('td', menu, ' data-main="0"')))}{body}</tr></table>"
        else:
            body = marked(blocks)
        before = [other(k) for k in ("notice", "header", "menu", "advert") if rng.random() < 0.5]
        after = [other(k) for k in ("share", "comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5]
        pages.append(f"<html><body>{inside(rng.choice(WRAPPERS), ''.join([*before, body, *after]))}</body></html>")
    return pages
