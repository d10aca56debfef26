"""Block structure of HTML pages and a tree-structured model over it.

A page becomes a tree of its block elements. Each element is content or not;
what it looks like (tag, class words, text, links) and what its parent is both have
a say. Sum-product messages, first from the leaves up and then from the root down,
give each element's exact chance to be content. The weights are learned from
labelled pages by following the gradient of their likelihood, which the same
messages give.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import product
from math import exp

#: Elements whose inside is no text of the page; without an end tag they run to the page's end.
HIDDEN = "script style template noscript iframe textarea title".split()
#: Elements whose inside is no text of the page either, but only up to an end tag of their own.
BOXES = "svg math object canvas select button".split()
#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody"
    " td tfoot th thead tr ul".split())
_VOID = frozenset(["hr"])
#: Open elements that a new one of the given name closes.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements whose name alone tells what they are for; others without a class follow their parent more closely.
_TELLING = frozenset("article aside dialog footer form header main nav search".split())
_STOPS = frozenset("ul ol dl menu table body div article section".split())
#: Elements that mean something else inside an article than beside it.
_EITHER = frozenset("header footer aside section nav".split())
_SENTENCE_END = re.compile(r"[.!?…](?=[\s\"')»”]|\Z)|[。！？]")

_CAREFUL = r"""(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
_PLAIN = r"(?P<attributes>[^>]*+)>"


def _patterns(markup: str) -> tuple[re.Pattern, re.Pattern]:
    """The pattern with attributes whose quotes may hold a >, and the one without.
    The first also finds, as ``broken``, tags after which quotes don't close."""
    return tuple(re.compile(markup + attributes + rest, re.DOTALL | re.IGNORECASE)
                 for attributes, rest in ((_CAREFUL, "|(?P<broken></?[a-z][^>]*+>)"), (_PLAIN, "|(?P<broken>(?!))")))


_MARKUP = _patterns(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)")
# Drawings may hold self-closed titles and styles, so only those with an end tag are passed over.
_BOX = _patterns(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})(?=[\s/>])[^<>]*+(?<!/)>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>{'|'.join(BOXES)})(?=[\s/>])")


class _Scanner:
    """Finds markup in time that grows with the page. Nothing behind the last > is
    markup; once quotes don't close, they no longer count."""

    def __init__(self, source: str, patterns: tuple[re.Pattern, re.Pattern]):
        self.source, self.end = source, source.rfind(">") + 1
        self.pattern, self.plain = patterns

    def next(self, at: int) -> re.Match | None:
        found = self.pattern.search(self.source, at, self.end)
        if found and found["broken"]:
            self.pattern = self.plain
            found = self.pattern.search(self.source, found.start(), self.end)
        if found and (found["hidden"] or self.source.startswith("<!--", found.start())):
            found = self.pattern.match(self.source, found.start())  # these may go on behind the last >
        return found


# A tag that the page's end cuts off.
_UNENDED = re.compile(r"<[a-z/!?]", re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_LABEL = re.compile(r"""\bdata-main\s*=\s*"?([01])""")
_UNSEEN = re.compile(r"""\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_LETTERS = re.compile(r"[a-z]+")


UNKNOWN = -1


@dataclass
class Page:
    """Block elements in page order, and runs of text with their element."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    telling: list[int] = field(default_factory=list)
    runs: list[tuple[int, str]] = field(default_factory=list)


def _boxes(source: str) -> dict[int, int]:
    """Start and end of each element of ``BOXES`` that has an end tag. An end tag
    belongs to the nearest open element of its name."""
    ends: dict[int, int] = {}
    begun: dict[str, list[int]] = defaultdict(list)
    scanner, at = _Scanner(source, _BOX), 0
    while markup := scanner.next(at):
        at = markup.end()
        if not (tag := (markup["tag"] or "").lower()):
            continue
        if markup["end"]:
            if begun[tag]:
                ends[begun[tag].pop()] = markup.end()
        elif tag not in ("svg", "math") or not markup["attributes"].endswith("/"):
            begun[tag].append(markup.start())
    return ends


class _Open:
    """Names and numbers of the elements that are open, and how many of each name."""

    def __init__(self):
        self.tags, self.path, self.count = ["page"], [0], Counter()

    def add(self, tag: str, number: int) -> None:
        self.tags.append(tag)
        self.path.append(number)
        self.count[tag] += 1

    def cut(self, place: int) -> None:
        """Close the elements from a place on."""
        self.count.subtract(self.tags[place:])
        del self.tags[place:], self.path[place:]

    def close(self, tag: str) -> None:
        if self.count[tag]:
            place = len(self.tags) - 1
            while self.tags[place] != tag:
                place -= 1
            self.cut(place)

    def begin(self, tag: str) -> None:
        """Close what a new element of this name ends."""
        if self.tags[-1] == "p":
            self.cut(len(self.tags) - 1)
        closed = _CLOSES.get(tag, ())
        if any(self.count[c] for c in closed):
            place = len(self.tags) - 1
            while place and self.tags[place] not in _STOPS:
                if self.tags[place] in closed:
                    self.cut(place)
                place -= 1


def parse(html: str | None, names: frozenset[str] | None = None) -> Page:
    """The page's tree. A missing end tag ends with its parent; ``data-main``
    attributes of labelled pages hold for all inside an element. Of class words
    only ``names`` count, if given: an element with others looks like one without."""
    page = Page([-1], [["tag=page"]], [UNKNOWN], [1])
    open_, at, run, in_link = _Open(), 0, [], False
    texts: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    source = html or ""
    boxes, scanner = _boxes(source), _Scanner(source, _MARKUP)

    def end_run() -> None:
        text = " ".join(unescape("".join(run)).split())
        if text:
            page.runs.append((open_.path[-1], text))
        run.clear()

    def say(text: str) -> None:
        run.append(text)
        size = len(text) - text.count(" ")
        own = texts[open_.path[-1]]
        own[0] += size
        own[1] += size if in_link else 0
        own[2] += 0 if in_link else len(_SENTENCE_END.findall(text))

    while markup := scanner.next(at):
        if markup.start() > at:
            say(source[at : markup.start()])
        at = boxes.get(markup.start(), markup.end())
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            in_link = not markup["end"]
            texts[open_.path[-1]][3] += in_link
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS:
            end_run()
            if markup["end"]:
                open_.close(tag)
                in_link = False
                continue
            open_.begin(tag)
            parent, attributes = open_.path[-1], markup["attributes"]
            found, label = [f"tag={tag}"], page.labels[parent]
            if tag in _EITHER and (open_.count["article"] or open_.count["main"]):
                found = [f"tag={tag} in article"]
            if attributes:
                words = _LETTERS.findall(" ".join("".join(m) for m in _NAMED.findall(attributes)).lower())
                found += {f"name={word}" for word in (w.removesuffix("s") for w in words) if names is None or word in names}
                if _UNSEEN.search(attributes):
                    found.append("unseen")
                if own := _LABEL.search(attributes):
                    label = int(own[1])
            telling = int(tag in _TELLING or len(found) > 1)
            if not telling:
                found[0] = f"plain {tag}"
                # The nearest element that says something counts through all that don't.
                found += [look if look.startswith("in ") else f"in {look}" for look in page.features[parent]
                          if look.startswith(("tag=", "name=", "plain ", "in tag=", "in name="))]
            page.parents.append(parent)
            page.features.append(found)
            page.labels.append(label)
            page.telling.append(telling)
            if tag not in _VOID:
                open_.add(tag, len(page.parents) - 1)
    say(_UNENDED.split(source[at:], maxsplit=1)[0])
    end_run()
    _describe(page, texts)
    return page


def _describe(page: Page, texts: dict[int, list[int]]) -> None:
    """Add what each element's own text is like, whether it holds links and how much
    of the page's sentences."""
    held, linked, spoken = ([0] * len(page.parents) for _ in range(3))
    for i, (size, links, sentences, count) in texts.items():
        if size:
            page.features[i].append(("mostly links" if count > 1 else "one link") if 2 * links > size else
                                    f"{'long' if size > 100 else 'short' if size < 25 else 'some'} {'sentences' if sentences else 'words'}")
        held[i], linked[i], spoken[i] = size, links, size - links if sentences else 0
    for i in range(len(held) - 1, 0, -1):
        for sums in (held, linked, spoken):
            sums[page.parents[i]] += sums[i]
    for i, size in enumerate(held):
        if size:
            page.features[i].append("holds links" if 2 * linked[i] > size else
                                    f"holds {'most' if 2 * spoken[i] > spoken[0] else 'some' if 10 * spoken[i] > spoken[0] else 'little'}")


def labelled_tree(html: str, names: frozenset[str] | None = None) -> Page:
    """The tree of a labelled page. Text outside labelled elements is content, and
    an element around labelled ones is what most of its text is."""
    page = parse(html, names)
    sizes, content = [0] * len(page.parents), [0] * len(page.parents)
    for i, text in page.runs:
        sizes[i] += len(text)
        content[i] += len(text) if page.labels[i] else 0
    for i in range(len(sizes) - 1, -1, -1):
        if page.labels[i] == UNKNOWN:
            page.labels[i] = int(2 * content[i] >= sizes[i])
        if i:
            sizes[page.parents[i]] += sizes[i]
            content[page.parents[i]] += content[i]
    return page


@dataclass
class TreeModel:
    """Weights of what an element looks like, and of parent and child labels:
    one table for children that look like nothing in particular, one for others."""

    weights: dict[str, float]
    pairs: list[list[list[float]]]
    names: frozenset[str] | None = None

    def marginals(self, page: Page) -> tuple[list[float], list[list[list[float]]]]:
        """Each element's chance to be content, and the expected number of
        parents and children for each pair of labels."""
        tables = [[exp(x) for row in table for x in row] for table in self.pairs]
        n, parents = len(page.parents), page.parents
        no = [1.0] * n
        yes = [exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in own)))) for own in page.features]
        up_no, up_yes = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):  # children follow their parents
            a, b = no[i], yes[i]
            total = a + b
            no[i], yes[i] = a, b = a / total, b / total
            e00, e01, e10, e11 = tables[page.telling[i]]
            m0, m1 = e00 * a + e01 * b, e10 * a + e11 * b
            up_no[i], up_yes[i] = m0 / (m0 + m1), m1 / (m0 + m1)
            p = parents[i]
            no[p] *= up_no[i]
            yes[p] *= up_yes[i]
            if no[p] + yes[p] < 1e-200:
                no[p], yes[p] = no[p] * 1e200, yes[p] * 1e200
        chance = [0.0] * n
        chance[0] = yes[0] / (no[0] + yes[0])
        expected = [[[0.0, 0.0], [0.0, 0.0]] for _ in tables]
        for i in range(1, n):
            p = chance[parents[i]]
            # What the parent hears from all but this child.
            rest0, rest1 = (1 - p) / up_no[i], p / up_yes[i]
            e00, e01, e10, e11 = tables[page.telling[i]]
            joint = (rest0 * e00 * no[i], rest0 * e01 * yes[i], rest1 * e10 * no[i], rest1 * e11 * yes[i])
            total = sum(joint)
            for k, x in enumerate(joint):
                expected[page.telling[i]][k // 2][k % 2] += x / total
            chance[i] = (joint[1] + joint[3]) / total
        return chance, expected

    def main_text(self, html: str | None) -> str:
        """Text of the elements that are more likely content than not."""
        page = parse(html, self.names)
        chance, _ = self.marginals(page)
        return "\n".join(text for i, text in page.runs if chance[i] > 0.5)


def learn(pages: Iterable[str], names: frozenset[str] | None = None, passes: int = 12, rate: float = 0.8, ridge: float = 0.0002) -> TreeModel:
    """Fit a model to pages whose ``data-main`` attributes say what is content.
    ``names`` are the class words that it may go by, by default all."""
    model = TreeModel(defaultdict(float), [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)])
    seen: dict[str | tuple[int, int, int], float] = defaultdict(lambda: 1e-6)
    trees = [labelled_tree(html, names) for html in pages]
    for _ in range(passes):
        for page in trees:
            chance, expected = model.marginals(page)
            gradient: dict[str, float] = defaultdict(float)
            for own, label, p in zip(page.features, page.labels, chance, strict=True):
                for f in own:
                    gradient[f] += label - p
            for f, g in gradient.items():
                g -= ridge * model.weights[f]
                seen[f] += g * g
                model.weights[f] += rate * g / seen[f] ** 0.5
            for i in range(1, len(page.parents)):
                expected[page.telling[i]][page.labels[page.parents[i]]][page.labels[i]] -= 1
            for t, a, b in product((0, 1), repeat=3):
                g = -expected[t][a][b] - ridge * model.pairs[t][a][b]
                seen[t, a, b] += g * g
                model.pairs[t][a][b] += rate * g / seen[t, a, b] ** 0.5
    return TreeModel(dict(model.weights), model.pairs, names)
