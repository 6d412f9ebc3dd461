"""Synthetic labelled pages for bootstrapping the content model: filler text in common web layouts.

Pages labelled from their own markup never cover sites built from generic containers, and a given
crawl may lack comments or consent notices. These synthetic pages cover those cases.
"""

import random
from collections.abc import Iterator

# Maps each boilerplate type to its semantic tag and commonly used class names.
_BOILERPLATE = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "masthead": ("header", "site-header masthead topbar"),
    "notice": ("div", "cookie-notice consent alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "sidebar": ("aside", "sidebar widget related-content"),
    "links": ("div", "related share tags post-share"),
    "form": ("form", "newsletter search login"),
    "comments": ("section", "comments comment-list discussion"),
    "footer": ("footer", "footer site-footer legal"),
}
_INLINE_BOILERPLATE = (
    "advert",
    "advert",
    "comments",
    "footer",
    "form",
    "links",
    "menu",
    "notice",
    "sidebar",
)


def generate_synthetic_pages(
    count: int = 500, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs that use semantic tags, descriptive class names, or neither."""
    for index in range(count):
        page = _PageGenerator(
            random.Random(f"{seed} {index}"), ("tags", "names", "plain")[index % 3]
        )
        yield page.html(), "\n\n".join(page.blocks)


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str) -> None:
        self.blocks: list[str] = []
        self._rng, self._style = rng, style

    def html(self) -> str:
        if self._chance(0.08):
            tag = self._rng.choice(["p", "p", "div"])
            return "".join(
                self._content(tag, 1, 60) for _ in range(self._rng.choice([1, 1, 2, 4]))
            )
        if self._chance(0.03):
            return self._furniture("menu") + self._some(0.3, "links", "form")
        main = self._some(0.25, "menu", "advert") + self._article()
        main += self._some(0.35, "links", "advert", "comments", "form")
        if self._chance(0.5):
            main = self._box("main", "main content container", main)
        columns = [
            self._some(0.15, "sidebar", "menu"),
            main,
            self._some(0.4, "sidebar"),
        ]
        top = self._some(0.6, "masthead", "menu") + self._some(0.3, "notice", "advert")
        bottom = (
            self._some(0.1, "comments")
            + self._some(0.8, "footer")
            + self._some(0.1, "notice")
        )
        if self._style != "tags" and self._chance(0.2):
            return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        row = "".join(columns)
        if self._chance(0.4):
            row = self._box("div", "row wrapper has-sidebar", row)
        return ("<form>{}</form>" if self._chance(0.04) else "{}").format(
            top + row + bottom
        )

    def _article(self) -> str:
        title = self._content("h1", 2, 12) if self._chance(0.85) else ""
        if title and self._chance(0.2):
            title = self._box("header", "entry-header headline", title)
        tag = "div" if self._chance(0.15) else "p"
        parts = [self._content(tag, 15 if self._style == "plain" else 1, 120)]
        parts += [
            self._part(tag) for _ in range(self._rng.choice([0, 1, 2, 3, 5, 8, 12]))
        ]
        if self._chance(0.1):
            parts = [self._box("div", "block column", part) for part in parts]
        body = "".join(parts)
        if self._chance(0.3):
            body = self._box("div", "entry-content article-body text", body)
        return self._box("article", "post article story content", title + body)

    def _part(self, tag: str) -> str:
        random_value = self._rng.random()
        if random_value < 0.08:
            return self._content("h2", 1, 8) + self._content(tag, 5, 100)
        if random_value < 0.14:
            return f"<ul>{''.join(self._content('li', 1, 20) for _ in range(3))}</ul>"
        if random_value < 0.17:
            return f"<table><tr>{self._content('td', 1, 6)}{self._content('td', 1, 6)}</table>"
        if random_value < 0.21:
            return f"<blockquote>{self._content('p', 4, 50)}</blockquote>"
        if random_value < 0.26:
            return f"<section>{self._content('h2', 1, 8)}{self._content(tag, 9, 150)}</section>"
        if random_value < 0.4 and self._style != "plain":
            return self._furniture(self._rng.choice(_INLINE_BOILERPLATE))
        if random_value < 0.31:
            return self._furniture("links")
        return self._content(tag, 1, 120)

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        self.blocks.append(text)
        first, space, rest = text.partition(" ")
        has_link = len(rest) > 30 and self._chance(0.2)
        return f"<{tag}>{f'<a>{first}</a>' if has_link else first}{space}{rest}</{tag}>"

    def _some(self, probability: float, *kinds: str) -> str:
        return "".join(
            self._furniture(kind) for kind in kinds if self._chance(probability)
        )

    def _furniture(self, kind: str) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""
        if kind == "menu":
            inner_html = self._links(2)
        elif kind == "masthead":
            tag = self._rng.choice(["div", "div", "h1"])
            inner_html = f"<{tag}><a>{self._words(1, 3)}</a></{tag}>{self._some(0.3, 'menu', 'form')}"
            inner_html += self._blurb(10) if self._chance(0.4) else ""
        elif kind == "links":
            inner_html = heading + self._links(8)
        elif kind == "sidebar":
            inner_html = (
                heading
                + (self._links(6) if self._chance(0.7) else "")
                + self._blurb(60)
            )
        elif kind == "comments":
            comments = [self._comment() for _ in range(self._rng.randint(1, 5))]
            list_html = f"<ol><li>{'<li>'.join(comments)}</ol>"
            inner_html = heading + (
                list_html if self._chance(0.3) else "".join(comments)
            )
        else:
            inner_html = self._blurb(40) + (
                self._links(2) if self._chance(0.25) else ""
            )
        return self._box(*_BOILERPLATE[kind], inner_html)

    def _comment(self) -> str:
        byline = self._rng.choice(["", "<div><a>{}</a></div>", "<b>{}</b>"])
        author = byline.format(self._words(1, 2))
        tag = self._rng.choice(["div", "div", "article"])
        return self._box(tag, "comment reply item", author + self._blurb(90))

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._rng.randint(2, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.5)
            else " | ".join(links)
        )

    def _blurb(self, max_words: int) -> str:
        # Include long boilerplate so that text length does not outweigh informative markup.
        if self._style != "plain" and self._chance(0.25):
            return "".join(
                f"<p>{self._words(40, 300)}</p>" for _ in range(self._rng.randint(1, 3))
            )
        return self._rng.choice(["<p>{}</p>", "{}"]).format(self._words(3, max_words))

    def _box(self, tag: str, class_names: str, inner_html: str) -> str:
        if tag == "form" or (self._style == "tags" and tag not in ("div", "section")):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            "" if self._style == "plain" else self._rng.choice(class_names.split())
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._rng.random() ** 0.7)
        return self._rng.randbytes(3 * count).hex(" ", 3) + (
            "." if self._chance(count / 8) else ""
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
