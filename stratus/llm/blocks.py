"""The text blocks of an HTML page, each with the elements around it."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

#: Elements of formulas, whose text belongs to the sentence around them.
MATH = frozenset(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements inside a line of text: they end no block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output picture progress "
    "q rb rp rt rtc ruby s samp slot small source span strike strong sub sup time tt u var wbr".split()
) | MATH
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset(
    "script style template noscript iframe object svg canvas audio video annotation annotation-xml".split()
)
#: Hidden elements that a new element inside them doesn't end together with one around them.
SEALED = frozenset("template noscript iframe object".split())
#: Elements that can't be part of a drawing, so that they end an open one, unless they lie in its embedded HTML.
ENDS_SVG = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
SVG_HTML = frozenset("foreignobject desc title".split())
#: Open elements that a new one of a kind ends, unless an element of the last kind lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}


#: Elements below this many open ones count as part of the lowest, as in browsers.  This bounds the work for a tag.
DEEPEST = 512


def in_line(tag: str) -> bool:
    """Whether an element is part of a line of text; elements that a page defines itself are."""
    return tag in INLINE or "-" in tag and tag not in HIDDEN


@dataclass(frozen=True)
class Element:
    tag: str
    names: tuple[str, ...]


@dataclass(frozen=True)
class Block:
    text: str
    around: tuple[Element, ...]
    linked: int


def _names(attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """Lower-case words of an element's class, id and role."""
    given = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role"))
    return tuple("".join(c if c.isalnum() else " " for c in given.lower()).split())


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0
        self.around: tuple[Element, ...] | None = ()
        self.too_deep: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section such as ``<![if ...]>``; like browsers, take a broken one for a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, 0)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                if self.around is None:
                    shown = takewhile(lambda e: e.tag not in HIDDEN, self.open)
                    self.around = tuple(e for e in shown if e.tag not in INLINE)
                self.blocks.append(Block(text, self.around, self.linked))
            self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _cut(self, place: int) -> None:
        """End the open element at ``place`` and all inside it."""
        self.around = None
        self.too_deep.clear()
        self.hidden -= sum(e.tag in HIDDEN for e in self.open[place:])
        del self.open[place:]

    def _push(self, tag: str, attributes: list[tuple[str, str | None]] = []) -> None:
        if tag in VOID:
            return
        if len(self.open) < DEEPEST or tag in HIDDEN and self.hidden == 1:
            self.open.append(Element(tag, _names(attributes)))
            self.around = None
        else:
            self.too_deep[tag] += 1

    def _end(self, tags: set[str], barriers: frozenset[str] | set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                self._cut(i)
            elif self.open[i].tag in barriers or self.open[i].tag in SEALED:
                return

    def _drawing(self) -> bool:
        return self.hidden > 0 and any(e.tag == "svg" for e in self.open)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_SVG and self._drawing():
            self._end({"svg"}, SVG_HTML)
        if tag in HIDDEN or self._drawing():
            self.hidden += tag in HIDDEN
            self._push(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif in_line(tag):
            if tag == "a":
                self.links = 1
            self._push(tag, [] if tag in INLINE else attributes)
        else:
            self.end_block()
            self.links = 0
            self._end({"p"}, {"table", "button"})
            if tag in ENDED_BY:
                self._end(*ENDED_BY[tag])
            self._push(tag, attributes)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in MATH or self._drawing() and tag not in ENDS_SVG:
            return
        if tag not in HIDDEN or tag == "script":
            self.handle_starttag(tag, attributes)

    def _end_inline(self, tag: str) -> None:
        """End an element of the current line, with hidden ones inside it."""
        drawing = self._drawing()
        for i in range(len(self.open) - 1, -1, -1):
            at = self.open[i].tag
            if at == tag:
                return self._cut(i)
            drawing = drawing and at != "svg"
            if not drawing and not in_line(at) and at not in HIDDEN:
                return None
        return None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if self.too_deep[tag]:
            self.too_deep[tag] -= 1
            self.hidden -= tag in HIDDEN
            if not (in_line(tag) or self.hidden):
                self.end_block()
        elif in_line(tag):
            self._end_inline(tag)
        elif tag not in VOID:
            place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), None)
            inside = tag in HIDDEN or place is not None and any(e.tag == "svg" for e in self.open[:place])
            if not inside:
                self.end_block()
            if place is not None:
                self._cut(place)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.links * len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order: white space is evened out and references are decoded."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks
