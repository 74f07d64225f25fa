"""Main text of web pages: the contiguous region with the greatest score.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, with weights learned from labelled pages: each weight is the logarithm of
how much more often such a token lies inside the main text than outside.  The names, roles,
classes and ids of elements have weights too, which add up: words below an element whose sum
marks boilerplate (menus, adverts, comments, ...) score negative as well, unless nearly
everything that could be main text lies in it, as in a wrapper of the whole page.  One
linear scan finds the contiguous region with the greatest sum; the boilerplate inside it is
left out of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from html import unescape
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.labelled_pages import PAGES

#: No part gives back what it took, so a page takes time in proportion to its length; a tag that never ends goes to the end.
TOKEN = re.compile(
    r"""<!--(?P<comment>.*?)(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|iframe|title)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
MARK = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
#: Elements that do not end a word or a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their end tags are often left out, so they never hold others open.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option colgroup".split()) | INLINE | VOID
#: Controls and drawings: nothing in them is main text.
CONTROLS = {name: re.compile(rf"<(/?){name}\b", re.IGNORECASE) for name in ("button", "select", "svg")}
#: Where one of these begins or ends, a control without an end tag is over.
BLOCKS = frozenset("address article aside blockquote dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table td th tr ul".split())
#: Elements that hold the whole page, whatever their class says.
OUTER = frozenset(("html", "body"))
#: Elements whose name alone may tell main text from boilerplate.
STRUCTURE = frozenset("article main nav aside header footer form".split())


#: A class that begins or ends with one of these tells about the page's layout or state, or files it under a topic.
NO_MARK = frozenset("no not non without with has have open opened closed enabled disabled tag category".split())
#: An element of boilerplate weighs no more than so many words against what follows it.
MOST_COST = 8.0
#: A mark of boilerplate is void if it takes away so many times more than what is left: main text, and all text.
MOST_LOSS, MOST_TEXT_LOSS = 20, 10


def _marks(name: str, attributes: str) -> Counter[str]:
    """The name of a structural element, and the words of the element's classes, id and role.

    The last word of a class says what it is, so it counts twice: post-comments are comments."""
    found = Counter({name} & STRUCTURE)
    for _, value in MARK.findall(attributes):
        for label in re.sub("([a-z])([A-Z])", r"\1-\2", value).lower().split():
            words = WORD.findall(label)
            if words and not NO_MARK & {words[0], words[-1]} and "with" not in words:
                found.update("." + w for w in [*words, words[-1]])
    return found


def tokens(page: str) -> Iterator[tuple[str, str, Counter[str] | None]]:
    """(kind, text, marks): kinds are text, open, close, skip and comment, in page order.

    A control is skipped up to its end tag, or up to the end of an element around it.  If
    the next tag of its name is no end tag, it is over at the next block."""
    at, control, within, closed = 0, "", Counter(), False
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield ("skip", control, None) if control else ("text", page[at : m.start()], None)
        at = m.end()
        if m["comment"] is not None:
            yield "comment", m["comment"], None
        elif m["raw"]:
            yield "skip", m["raw"].lower(), None
        elif m["name"]:
            name = m["name"].lower()
            empty = m["attributes"].endswith("/")
            if control:
                around = m["close"] and name not in LOOSE and not within[name]
                if not around and (closed or name not in BLOCKS and (name != control or name == "svg")):
                    if not empty:
                        within[name] += -1 if m["close"] else 1
                    yield "skip", name, None
                    continue
                control = ""
            if name in CONTROLS:
                if not m["close"] and not (empty and name == "svg"):
                    following = CONTROLS[name].search(page, at)
                    control, within, closed = name, Counter(), bool(following and following[1])
                yield "skip", name, None
                continue
            yield ("close", name, None) if m["close"] else ("open", name, _marks(name, m["attributes"]))
    if at < len(page):
        yield ("skip", control, None) if control else ("text", page[at:], None)


class MainTextModel:
    """Weights of words, tags and element marks, counted in labelled pages."""

    def __init__(self, pages: tuple[str, ...] = PAGES):
        inside, outside, words = Counter(), Counter(), [1, 1]
        for page in pages:
            main, stack = False, []
            for kind, text, marks in tokens(page):
                if kind == "comment":
                    main = {"main": True, "/main": False}.get(text, main)
                elif kind == "text":
                    n = len(text.split())
                    words[not main] += n
                    for mark in set().union(*(m for _, m in stack)):
                        (inside if main else outside)[mark] += n
                elif kind != "skip":
                    (inside if main else outside)["<" + text] += 1
                    if kind == "open" and text not in LOOSE | OUTER:
                        stack.append((text, marks))
                    elif kind == "close" and any(n == text for n, _ in stack):
                        while stack.pop()[0] != text:
                            pass
        ratio = {k: log((inside[k] + 0.5) / (outside[k] + 0.5)) for k in inside | outside}
        self.word = max(0.5, log(words[0] / words[1]) + 1)
        self.tags = {k[1:]: min(-0.05, v) for k, v in ratio.items() if k[0] == "<"}
        self.marks = {k: v for k, v in ratio.items() if k[0] != "<" and abs(v) > 1}

    def element(self, marks: Counter[str], in_main: bool) -> float:
        """Positive for elements that hold main text, negative for boilerplate, 0 if unknown.

        An article's own header belongs to it."""
        return sum(n * self.marks.get(m, 0.0) for m, n in marks.items() if not (in_main and m.strip(".") == "header"))


@lru_cache(maxsize=4)
def _model(pages: tuple[str, ...]) -> MainTextModel:
    return MainTextModel(pages)


def _best_region(scores: list[float]) -> tuple[int, int]:
    """The contiguous range with the greatest sum, by one scan; the longest if several have it."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0:
            best, found = total, (start, i + 1)
    return found


@dataclass(slots=True)
class _Element:
    name: str
    around: _Element | None
    own: float = 0.0
    lean: float = 0.0  # positive: main text, negative: boilerplate, 0: unknown
    in_main: bool = False
    end: int = 0  # number of the first element that begins after this one
    words: int = 0
    main_words: int = 0


class _Elements:
    """The elements of a page, in the order in which they begin."""

    def __init__(self, model: MainTextModel):
        self.model, self.open_names = model, Counter()
        self.every = [_Element("", None)]  # the page itself
        self.stack = self.every[:]

    def begin(self, name: str, marks: Counter[str]) -> None:
        around = self.stack[-1]
        new = _Element(name, around, 0.0 if name in OUTER else self.model.element(marks, around.in_main))
        new.in_main = around.in_main or new.own > 0
        self.open_names[name] += 1
        self.stack.append(new)
        self.every.append(new)

    def end(self, name: str) -> None:
        while self.open_names[name]:
            if self._close() == name:
                break

    def _close(self) -> str:
        done = self.stack.pop()
        done.end = len(self.every)
        self.open_names[done.name] -= 1
        if done.around:
            done.around.words += done.words
            done.around.main_words += done.main_words
        return done.name

    def _outermost(self, at: int, end: int, marked: list[tuple[int, int]]) -> tuple[int, int]:
        """Adds the outermost boilerplate among these elements to ``marked``; returns its words and main words."""
        words = main_words = 0
        while at < end:
            element = self.every[at]
            if element.own < 0:
                heappush(marked, (-element.words, at))
                words, main_words, at = words + element.words, main_words + element.main_words, element.end
            else:
                at += 1
        return words, main_words

    def settle(self) -> None:
        """Closes what is open and decides what every element holds."""
        while self.stack:
            self._close()
        page, marked = self.every[0], []
        gone, main_gone = self._outermost(1, page.end, marked)
        left, main_left = page.words - gone, page.main_words - main_gone
        while marked:
            at = heappop(marked)[1]
            element = self.every[at]
            if MOST_TEXT_LOSS * left >= element.words or main_left and MOST_LOSS * main_left >= element.main_words:
                break
            element.own = 0.0
            gone, main_gone = self._outermost(at + 1, element.end, marked)
            left, main_left = left + element.words - gone, main_left + element.main_words - main_gone
        for element in self.every[1:]:
            around = element.around
            element.lean = around.lean if around.lean < 0 else element.own or around.lean
            element.in_main = around.in_main or element.lean > 0


def main_text(page: str | None, model: MainTextModel | None = None) -> str:
    """The page's main text: its blocks in page order, joined by one space.

    White space within a block becomes one space and character references are decoded.
    Empty if the page is NULL or has no words outside boilerplate."""
    model = model or _model(PAGES)
    elements, pieces = _Elements(model), []
    for kind, text, marks in tokens(page or ""):
        n, around = 0, elements.stack[-1]
        if kind == "text":
            text = unescape(text)
            n = len(text.split())
            around.words += n
            around.main_words += n * around.in_main
        if kind == "open" and text not in LOOSE:
            elements.begin(text, marks)
            around = elements.stack[-1]
        elif kind == "close" and text not in LOOSE:
            elements.end(text)
        pieces.append((kind, text, n, around))
    elements.settle()

    parts, scores, unknown, known, cost = [], [], [], False, 0.0
    for kind, text, n, around in pieces:
        lean = around.lean
        if kind == "text":
            parts.append(text if lean >= 0 else "")
            score = model.word * n if lean >= 0 else -model.word * n
            known |= lean > 0 and n > 0
            unknown += [len(scores)] if lean == 0 else []
        elif kind in ("comment", "skip"):
            parts.append("")
            score = 0.0
        else:
            parts.append("" if text in INLINE else "\n")
            score = -0.01 if around.in_main else model.tags.get(text, -1.0)
        if lean < 0:
            # boilerplate within a known main element is left out, but does not end the region
            score = 0.0 if around.in_main else max(score, -cost)
            cost += score
        elif n:
            cost = MOST_COST * model.word
        scores.append(score)
    for i in unknown if known else ():  # beside known main text, other words need to be many
        scores[i] *= 0.3
    start, end = _best_region(scores)
    return " ".join("".join(parts[start:end]).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", labelled: tuple[str, ...] = PAGES) -> DataFrame:
    """``pages`` with the main text of their html in ``text_col``, in place of the html."""

    @F.pandas_udf("string")
    def extract(html):
        model = _model(labelled)
        return html.map(lambda page: main_text(page, model))

    rest = [c for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*rest, extract(F.col(html_col)).alias(text_col))
