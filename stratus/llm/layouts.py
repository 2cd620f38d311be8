"""Labelled example pages for the main-text model.

Each page is put together from parts whose role is known: an article of varying
markup, and the menus, notices, adverts, forms, link lists, reader comments and
footers around or inside it.  All parts draw on the same made-up words, so that the
model has to learn from structure and shape, not from vocabulary.
"""

from __future__ import annotations

import random

#: Names that site templates commonly give to the parts of a page.
ARTICLE_NAMES = "content main post entry article story body text post-body entry-content article-body page-content".split()
SIDE_PARTS = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topnav menubar tabs toc".split(),
    "head": "header masthead site-header top branding logo banner-top".split(),
    "side": "sidebar aside widget related more-stories recommended popular trending tags archive rail".split(),
    "notice": "cookie cookies consent notice gdpr alert popup modal newsletter subscribe paywall banner message".split(),
    "advert": "ad ads advert advertisement sponsored promo promotion adbox sponsor banner-ad teaser".split(),
    "social": "share social sharing follow meta byline author-box print tools".split(),
    "comments": "comments comment commentlist responses discussion replies disqus feedback reviews".split(),
    "foot": "footer site-footer copyright legal bottom colophon imprint".split(),
}
TAGS = {
    "menu": ["nav", "div", "ul"],
    "head": ["header", "div"],
    "side": ["aside", "div", "section"],
    "notice": ["div", "section", "aside"],
    "advert": ["div", "aside"],
    "social": ["div", "ul"],
    "comments": ["section", "div", "ol"],
    "foot": ["footer", "div"],
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class PageMaker:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.words = ["".join(self.rng.choices(LETTERS, k=self.rng.randint(2, 9))) for _ in range(2000)]

    def sentence(self, least: int, most: int) -> str:
        words = self.rng.choices(self.words, k=self.rng.randint(least, most))
        return " ".join(words).capitalize() + self.rng.choice([".", ".", ".", "", "!", "?"])

    def text(self, sentences: int) -> str:
        return " ".join(self.sentence(3, 20) for _ in range(self.rng.randint(1, sentences)))

    def article(self, main: set[str]) -> str:
        def block(tag: str, text: str) -> str:
            main.add(text)
            return f"<{tag}>{text}</{tag}>" if self.rng.random() < 0.9 or tag != "p" else f"<p>{text}"

        parts = [block(self.rng.choice(["h1", "h1", "h2"]), self.sentence(2, 12))]
        if self.rng.random() < 0.2:
            parts[0] = f"<header>{parts[0]}</header>"
        for _ in range(self.rng.randint(1, 12)):
            kind = self.rng.random()
            if kind < 0.75:
                parts.append(block("p", self.text(6)))
            elif kind < 0.83:
                parts.append(block(self.rng.choice(["h2", "h3", "h4"]), self.sentence(1, 8)))
            elif kind < 0.9:
                items = "".join(block("li", self.sentence(2, 15)) for _ in range(self.rng.randint(2, 5)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.94:
                parts.append(block(self.rng.choice(["blockquote", "pre", "figcaption", "td"]), self.text(2)))
            else:
                parts.append(self.part(self.rng.choice(["advert", "side", "social", "notice"])))
        style, inner = self.rng.random(), "".join(parts)
        name = self.rng.choice(ARTICLE_NAMES)
        if style < 0.4:
            return f"<article>{inner}</article>"
        if style < 0.6:
            return f"<main><div class='{name}'>{inner}</div></main>"
        return f"<div {self.rng.choice(['class', 'id'])}='{name}'>{inner}</div>"

    def part(self, role: str) -> str:
        tag, name = self.rng.choice(TAGS[role]), self.rng.choice(SIDE_PARTS[role])
        named = f" {self.rng.choice(['class', 'id'])}='{name}'" if tag in ("div", "section", "ul", "ol") else ""
        if role in ("menu", "social") or role == "side" and self.rng.random() < 0.5:
            items = [f"<li><a href='/x'>{self.sentence(1, 4)}</a></li>" for _ in range(self.rng.randint(2, 8))]
            inner = "".join(items) if tag in ("ul", "ol") else f"<ul>{''.join(items)}</ul>"
        elif role == "comments":
            inner = "".join(
                f"<{'li' if tag == 'ol' else 'div'} class='comment'><p>{self.text(4)}</p></{'li' if tag == 'ol' else 'div'}>"
                for _ in range(self.rng.randint(1, 5))
            )
        elif role == "notice" and self.rng.random() < 0.5:
            inner = f"<form><label>{self.sentence(2, 8)}</label><button>{self.sentence(1, 2)}</button></form>"
        elif role == "foot":
            inner = f"&copy; {self.rng.randint(1999, 2030)} {self.sentence(1, 8)}"
        else:
            inner = self.rng.choice(["<p>{}</p>", "{}", "<h3>{}</h3>"]).format(self.text(3))
        return f"<{tag}{named}>{inner}</{tag}>"

    def page(self) -> tuple[str, set[str]]:
        """A page and the texts of its main blocks."""
        main: set[str] = set()
        before = [self.part(r) for r in ("head", "menu", "notice", "advert", "side") if self.rng.random() < 0.5]
        after = [self.part(r) for r in ("social", "advert", "comments", "side", "notice", "foot") if self.rng.random() < 0.5]
        title = f"<head><title>{self.sentence(2, 9)}</title></head>"
        return f"<html>{title}<body>{''.join(before)}{self.article(main)}{''.join(after)}</body></html>", main


def labelled_pages(count: int, seed: int = 3) -> list[tuple[str, set[str]]]:
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
