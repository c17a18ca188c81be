"""Text of the first element matching a tag and class fragments.

A small per-page helper run inside an Arrow-batched pandas UDF.  It uses the
standard library's tolerant HTML tokenizer: script and style bodies and
comments are not markup, entities are decoded, and unclosed tags end at the
end of the page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import chain, combinations
from typing import Sequence

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

# Runs of these characters become one space in extracted text.
SPACE_RUN = "[ \\t\\r\\n\\f\\u00a0]+"
_SPACE_RUN = re.compile(SPACE_RUN)

# One class of a class attribute.
_CLASS = re.compile("[^ \\t\\r\\n\\f]+")


class ElementSpec:
    """A tag name and class fragments, all matched case-insensitively."""

    def __init__(self, tag: str, fragments: Sequence[str] = ()):
        self.tag = tag.lower()
        self.fragments = tuple(f.lower() for f in fragments)

    def matches(self, tag: str, attrs) -> bool:
        if tag != self.tag:
            return False
        if not self.fragments:
            return True
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v or ""
                break
        if cls is None:
            return False
        cls = cls.lower()
        return all(f in cls for f in self.fragments)


class _AllFound(Exception):
    """Every wanted element has ended; the rest of the page does not matter."""


class _FirstMatches(HTMLParser):
    def __init__(self, specs: Sequence[ElementSpec]):
        super().__init__(convert_charrefs=True)
        self.specs = list(specs)
        self.stack: list[str] = []
        self.found: list[list[str] | None] = [None] * len(specs)
        self.done = [False] * len(specs)
        # index of spec -> stack depth of its open element
        self.open: dict[int, int] = {}
        self.in_raw = 0

    def parse_marked_section(self, i, report=1):
        """Treat sections such as ``<![if x]>`` as comments, whatever their keyword."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def _stop_if_complete(self):
        if all(self.done):
            raise _AllFound

    def _wanted(self, tag, attrs) -> list[int]:
        """Numbers of the texts that begin with this element."""
        return [i for i, spec in enumerate(self.specs) if self.found[i] is None and spec.matches(tag, attrs)]

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.in_raw += 1
        for i in self._wanted(tag, attrs):
            self.found[i] = []
            if tag in VOID_TAGS:
                self.done[i] = True
            else:
                self.open[i] = len(self.stack)
        if tag not in VOID_TAGS:
            self.stack.append(tag)
        self._stop_if_complete()

    def handle_startendtag(self, tag, attrs):
        for i in self._wanted(tag, attrs):
            self.found[i] = []
            self.done[i] = True

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.in_raw:
            self.in_raw -= 1
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack)
            for i, d in list(self.open.items()):
                if d >= depth:
                    self.done[i] = True
                    del self.open[i]
            if top == tag:
                break
        self._stop_if_complete()

    def handle_data(self, data):
        if self.in_raw:
            return
        for i in self.open:
            if not self.done[i]:
                self.found[i].append(data)


def _normalise(parts: list[str] | None) -> str | None:
    if parts is None:
        return None
    return _SPACE_RUN.sub(" ", "".join(parts)).strip(" ")


def first_texts(html: str | None, specs: Sequence[ElementSpec]) -> list[str | None]:
    """Text of the first element matching each spec, or None where none does.

    Text is all descendant text with entities decoded, runs of white space
    (including U+00A0) collapsed to one space, and trimmed.
    """
    if html is None:
        return [None] * len(specs)
    parser = _FirstMatches(specs)
    try:
        parser.feed(html)
        parser.close()
    except _AllFound:
        pass
    return [_normalise(p) for p in parser.found]


class _FirstOfEachClass(_FirstMatches):
    """Collects every element that is the first one with its tag and some one or two classes."""

    def __init__(self):
        super().__init__([])
        self.seen: set[tuple[str, ...]] = set()
        #: Tag and class sets of every collected text.
        self.first_of: list[tuple[str, list[tuple[str, ...]]]] = []

    def _stop_if_complete(self):
        """A later element may always be the first of its classes."""

    def _wanted(self, tag, attrs) -> list[int]:
        classes = sorted(set(_CLASS.findall((dict(reversed(attrs)).get("class") or "").lower())))
        new = [own for own in chain(((c,) for c in classes), combinations(classes, 2)) if (tag, *own) not in self.seen]
        if not new:
            return []
        self.seen.update((tag, *own) for own in new)
        self.first_of.append((tag, new))
        self.found.append(None)
        self.done.append(False)
        return [len(self.found) - 1]


def texts_by_class(html: str) -> list[tuple[str, list[tuple[str, ...]], str]]:
    """(tag, class sets, text) of every element that is the page's first with these one or two classes.

    Classes are the words of the class attribute, sorted and in lower case; texts are as in ``first_texts``.
    """
    parser = _FirstOfEachClass()
    parser.feed(html)
    parser.close()
    return [(tag, sets, _normalise(parts)) for (tag, sets), parts in zip(parser.first_of, parser.found)]
