"""Training data generation for the block labeller, without manual annotation.

Corpus pages are weakly labelled from their HTML landmarks where those are unambiguous. To cover pages without
landmarks, synthetic pages with known main text are generated from corpus words in a range of common layouts.
"""

import math
from collections.abc import Sequence
from html import escape
from random import Random

from visitmart.llm.html.blocks import Block

# Boilerplate component -> (semantic tag, if any; space-separated class names commonly used for it).
BOILERPLATE_ELEMENTS = {
    "header": ("header", "header masthead topbar top branding logo hero"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager tabs toc",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice gdpr alert popup modal overlay banner disclaimer paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget widgets complementary secondary",
    ),
    "related": (
        "aside",
        "related recommended popular trending teaser teasers more share sharing social tags",
    ),
    "form": ("form", "form newsletter subscribe signup search login contact"),
    "comments": (
        None,
        "comments comment discussion replies reply responses respond thread feedback reviews",
    ),
    "footer": (
        "footer",
        "footer foot bottom copyright colophon legal contentinfo imprint",
    ),
}
ARTICLE_NAMES = "article content main post story entry text body primary prose".split()
WRAPPER_NAMES = "page wrap wrapper container layout row col grid inner outer site box block section item".split()
# Typical phrases for each boilerplate component.
BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20%!"),
    "related": (
        "Related articles",
        "Read more",
        "Share this article",
        "You may also like",
    ),
    "form": ("Subscribe to our newsletter", "Your email address", "Sign in", "Search"),
    "comments": ("Comments", "3 comments", "Leave a reply"),
    "footer": ("© 2024 All rights reserved.", "Terms of use | Privacy | Contact"),
}

_BOILERPLATE_MARKERS = frozenset(
    marker
    for tag, names in BOILERPLATE_ELEMENTS.values()
    for marker in (tag, *(f".{name}" for name in names.split()))
    if marker
)
_HEADER_MARKERS = frozenset(
    ["header", *(f".{name}" for name in BOILERPLATE_ELEMENTS["header"][1].split())]
)


def label_by_landmarks(blocks: Sequence[Block]) -> list[float]:
    """Label blocks 1 for prose in the article containing the title, 0 for marked boilerplate, and NaN if ambiguous."""

    def label_block(block: Block) -> float:
        markers = block.path & _BOILERPLATE_MARKERS
        if markers:
            # An article's title is often wrapped in its own header, which is not boilerplate.
            return (
                math.nan
                if markers <= _HEADER_MARKERS and block.shape.beside_title
                else 0.0
            )
        is_prose = (
            "parent:article" in block.path
            and "leaf:div" not in block.path
            and block.shape.link_share < 0.5
        )
        return 1.0 if is_prose and block.shape.beside_title else math.nan

    return [label_block(block) for block in blocks]


def label_by_main_text(blocks: Sequence[Block], main_text: str) -> list[float]:
    """Label blocks 1 if they match a line of the ground-truth main text, otherwise 0."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return [float(block.text in lines) for block in blocks]


class SyntheticPageGenerator:
    """Generates one page from the given words, using semantic elements, descriptive class names, or neither."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._style = rng.choice(
            ["semantic", "semantic", "named", "named", "bare", "bare"]
        )
        self._main_lines: list[str] = []

    def make(self) -> tuple[str, str]:
        """Generate a page with boilerplate and return its HTML and main text."""
        top = self._some(notice=0.4, header=0.7, menu=0.8, advert=0.4, form=0.1)
        column = (
            self._some(menu=0.2, advert=0.1)
            + self._article()
            + self._some(related=0.3, comments=0.5, form=0.2)
        )
        if self._chance(0.4):
            column = self._element(
                "main" if self._style == "semantic" else "div", column, ARTICLE_NAMES
            )
        columns = [column, self._some(sidebar=0.7)][:: self._random.choice([1, 1, -1])]
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self._some(comments=0.1, advert=0.2, form=0.1, footer=0.9, notice=0.2)
        page = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return (
            page if self._chance(0.1) else f"<html><body>{page}</body></html>"
        ), "\n".join(self._main_lines)

    def make_plain(self) -> tuple[str, str]:
        """Generate a page without boilerplate and return its HTML and main text."""
        title = (
            f"<h1>{self._main(2, 10)}</h1>" * self._chance(0.3)
            if self._chance(0.8)
            else ""
        )
        page = self._wrapped(title + self._body(self._random.randint(1, 4)))
        return (
            page if self._chance(0.4) else f"<html><body>{page}</body></html>"
        ), "\n".join(self._main_lines)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        text = " ".join(self._random.choices(self._words, k=count))
        return (
            text.rstrip(".") + "."
            if self._chance(0.8 if max_words > 12 else 0.1)
            else text
        )

    def _side(self, min_words: int, max_words: int, component: str = "") -> str:
        phrases = BOILERPLATE_PHRASES.get(component)
        return (
            self._random.choice(phrases)
            if phrases and self._chance(0.4)
            else escape(self._text(min_words, max_words))
        )

    def _main(self, min_words: int, max_words: int) -> str:
        self._main_lines.append(self._text(min_words, max_words))
        words = escape(self._main_lines[-1]).split()
        if len(words) > 6 and self._chance(0.25):
            count = self._random.randint(1, len(words) // 3)
            words[1 : 1 + count] = [f'<a href="/">{" ".join(words[1 : 1 + count])}</a>']
        return " ".join(words)

    def _element(self, tag: str, content: str, class_names: Sequence[str]) -> str:
        if self._style == "bare" or (
            tag not in ("div", "section") and self._chance(0.7)
        ):
            return f"<{tag}>{content}</{tag}>"
        prefix = [self._random.choice(WRAPPER_NAMES + ARTICLE_NAMES)] * self._chance(
            0.3
        )
        return f'<{tag} class="{"-".join([*prefix, self._random.choice(class_names)])}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            self._element("div", content, WRAPPER_NAMES)
            if self._chance(0.35)
            else content
        )

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._side(1, max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.35):
            return self._several(2, 6, lambda: self._link(max_words))
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _line(self, content: str) -> str:
        tag = self._random.choice(["p", "p", "div"])
        return f"<{tag}>{content}</{tag}>"

    def _heading(self, component: str = "") -> str:
        level = self._random.randint(2, 4)
        return (
            f"<h{level}>{self._side(1, 4, component)}</h{level}>"
            if self._chance(0.6)
            else ""
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._style == "semantic" else "div"]
        )
        has_author = self._chance(0.7)
        has_reply = self._chance(0.4)

        def build_comment() -> str:
            body = self._several(1, 2, lambda: self._line(self._side(5, 90)))
            content = (
                self._line(self._side(1, 4)) * has_author
                + body
                + self._link(1) * has_reply
            )
            return self._element(tag, content, ["comment", "item", "reply", "post"])

        comments = self._several(1, 5, build_comment)
        return self._heading("comments") + (
            f"<ol>{comments}</ol>" if tag == "li" else comments
        )

    def _content(self, component: str) -> str:
        def build_snippet(max_words: int) -> str:
            text = self._side(
                2, max_words, component
            ) + f" {self._link()}" * self._chance(0.4)
            return self._line(text) if self._chance(0.6) else text

        def build_teaser() -> str:
            return f"<div><h3>{self._link(9)}</h3>{self._line(self._side(8, 35))}</div>"

        def build_suggestions() -> str:
            return (
                self._several(2, 3, build_teaser)
                if self._chance(0.3)
                else self._links(9)
            )

        def build_widget() -> str:
            return self._heading() + (
                build_snippet(60) if self._chance(0.4) else self._links(8)
            )

        builders = {
            "header": lambda: self._line(self._link()) * self._chance(0.6)
            + build_snippet(10)
            + self._some(menu=0.4),
            "menu": self._links,
            "notice": lambda: build_snippet(45)
            + f"<button>{self._side(1, 2)}</button>" * self._chance(0.5),
            "advert": lambda: (
                self._link(14) if self._chance(0.4) else build_snippet(35)
            ),
            "sidebar": lambda: self._several(1, 3, build_widget),
            "related": lambda: self._heading(component) + build_suggestions(),
            "form": lambda: f"{build_snippet(25)}<label>{self._side(1, 3)}</label><input><button>{self._side(1, 2)}</button>",
            "comments": self._comments,
            "footer": lambda: self._links() * self._chance(0.5)
            + self._several(1, 2, lambda: build_snippet(40)),
        }
        return builders[component]()

    def _some(self, **probabilities: float) -> str:
        """Generate HTML for the named boilerplate components, including each with its given probability."""
        elements = []
        for component in (
            component
            for component, probability in probabilities.items()
            if self._chance(probability)
        ):
            semantic_tag, class_names = BOILERPLATE_ELEMENTS[component]
            is_semantic = (
                semantic_tag
                and (self._style == "semantic" or component == "form")
                and self._chance(0.7)
            )
            tag = (
                semantic_tag
                if is_semantic
                else (
                    "section"
                    if self._style == "semantic" and self._chance(0.4)
                    else "div"
                )
            )
            elements.append(
                self._element(
                    tag, self._wrapped(self._content(component)), class_names.split()
                )
            )
        return "".join(elements)

    def _body(self, length: int, **boilerplate_probabilities: float) -> str:
        paragraph = self._random.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br><br>"]
        )

        def build_list(tag: str) -> str:
            return f"<{tag}>{self._several(2, 5, lambda: f'<li>{self._main(2, 25)}</li>')}</{tag}>"

        def build_row(cell_tag: str) -> str:
            return f"<tr>{self._several(2, 3, lambda: f'<{cell_tag}>{self._main(1, 6)}</{cell_tag}>')}</tr>"

        non_paragraph_builders = [
            lambda: f"<h2>{self._main(2, 9)}</h2>",
            lambda: f"<h3>{self._main(2, 9)}</h3>",
            lambda: build_list(self._random.choice(["ul", "ol"])),
            lambda: f"<blockquote>{self._random.choice(['{}', '<p>{}</p>']).format(self._main(5, 60))}</blockquote>",
            lambda: f"<pre>{self._main(3, 40)}</pre>",
            lambda: f"<table>{build_row('th') if self._chance(0.5) else ''}{build_row('td')}</table>",
            lambda: f"<figure><img><figcaption>{self._main(3, 16)}</figcaption></figure>",
            lambda: f"<section><h2>{self._main(2, 9)}</h2><p>{self._main(10, 120)}</p></section>",
        ]
        parts = [paragraph.format(self._main(3, 120))]
        for _ in range(length - 1):
            parts.append(self._some(**boilerplate_probabilities))
            if self._chance(0.25):
                parts.append(self._random.choice(non_paragraph_builders)())
            else:
                parts.append(
                    paragraph.format(self._main(self._random.choice([1, 12, 12]), 120))
                )
        return "".join(parts)

    def _article(self) -> str:
        # Without class names or semantic elements, inline boilerplate is indistinguishable from the article text.
        inline_weight = 0.0 if self._style == "bare" else 1.0
        length = self._random.randint(1, 10)
        body = self._body(
            length,
            advert=0.08 * inline_weight,
            related=0.04,
            form=0.02,
            notice=0.02 * inline_weight,
        )
        title = f"<h1>{self._main(2, 12)}</h1>" if self._chance(0.85) else ""
        if title and self._chance(0.2):
            title = self._element(
                "header" if self._style == "semantic" else "div",
                title,
                ["title", "headline"],
            )
        if self._chance(0.35):
            body = self._element("div", body, ARTICLE_NAMES)
        trailing_boilerplate = self._some(
            related=0.15, footer=0.1 * inline_weight, comments=0.15 * inline_weight
        )
        tag = (
            self._random.choice(["article"] * 4 + ["main", "section"])
            if self._style == "semantic"
            else "div"
        )
        return self._element(tag, title + body + trailing_boilerplate, ARTICLE_NAMES)
