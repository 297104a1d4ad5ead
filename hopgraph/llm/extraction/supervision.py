"""Weak supervision for the block labeller: training pages that need no manual labelling.

Some pages identify their article with semantic markup. A model trained only on those would just learn that markup, so
their text is also inserted into synthetic layouts, many of which have uninformative or misleading tags and class names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from html import escape
from random import Random

from hopgraph.llm.extraction.leaves import OUTER_PREFIX, Leaf, parse_leaves

# The tags and the class, id or role keywords that commonly identify each page section.
ARTICLE_MARKUP = ("article main", "article body content entry main post story text")
BOILERPLATE_MARKUP = {
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    ),
    "header": ("header", "banner header logo masthead topbar"),
    "footer": ("footer", "colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "complementary popular rail recommended related side sidebar widget",
    ),
    "notice": ("dialog", "alert consent cookie cookies gdpr modal notice popup"),
    "advert": ("aside", "ad ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "login newsletter search signup subscribe"),
    "sharing": ("aside", "share sharing social tags"),
    "comments": ("", "comment comments discussion replies reply responses"),
}
_ARTICLE_MARKERS = frozenset(
    prefix + name for name in ("article", "main") for prefix in ("", ".", OUTER_PREFIX)
)
_BOILERPLATE_MARKERS = frozenset(
    marker
    for tags, words in BOILERPLATE_MARKUP.values()
    for marker in (*tags.split(), *(f".{word}" for word in words.split()))
)
_HEADER_MARKERS = frozenset({"header", ".header", f"{OUTER_PREFIX}header"})
# All markers that `labels_from_markup` looks for in a leaf's path.
LABEL_MARKERS = _ARTICLE_MARKERS | _BOILERPLATE_MARKERS | _HEADER_MARKERS
_BOILERPLATE_WORDS = [
    word for _, words in BOILERPLATE_MARKUP.values() for word in words.split()
]
_NEUTRAL_NAMES = "block body box col container content inner item page row section text wrap wrapper".split()
# Sentinel that marks article blocks in a generated page. It is stripped after parsing.
_FLAG = "\ue000"

LabelledPage = tuple[list[Leaf], list[bool]]


def labels_from_markup(leaves: Sequence[Leaf]) -> list[bool]:
    """Label leaves inside an article and outside boilerplate as True. All are False if there is no article markup."""

    def is_main_content(leaf: Leaf) -> bool:
        path = leaf.path - _HEADER_MARKERS if leaf.element.tag == "h1" else leaf.path
        return not path.isdisjoint(_ARTICLE_MARKERS) and path.isdisjoint(
            _BOILERPLATE_MARKERS | _HEADER_MARKERS
        )

    return [is_main_content(leaf) for leaf in leaves]


class LayoutGenerator:
    """Generates labelled pages. All sections sample from the same `texts`, so only structure and context differ."""

    def __init__(self, texts: Sequence[str], seed: int):
        self._texts = [escape(text.replace(_FLAG, "?")) for text in texts] or [
            "Some words stand in for text. " * 12
        ]
        self._random = Random(seed)
        # Per-page state: the probability that a section gets semantic markup, and whether to force an <article> tag.
        self._explicitness = 1.0
        self._has_article_tag = False

    def page(self) -> LabelledPage:
        rng = self._random
        self._explicitness, self._has_article_tag = (
            rng.choice([0.0, 0.6, 1.0]),
            rng.random() < 0.3,
        )
        top = self._some(0.7, "notice", "header", "menu", "advert")
        side = self._some(0.4, "sidebar", "advert", "form")
        below = self._some(0.45, "sharing", "sidebar", "comments")
        centre = self._article() + below if rng.random() < 0.98 else ""
        if rng.random() < 0.4:
            centre = self._marked(("main", "content main"), centre)
        columns = rng.sample([side, centre], 2)
        if rng.random() < 0.15:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        bottom = (
            self._some(0.2, "form", "menu")
            + self._some(0.9, "footer")
            + self._some(0.2, "notice")
        )
        # Some sites wrap the whole page in a single form.
        root_tag = "<form>" if rng.random() < 0.1 else "<body>"
        leaves = parse_leaves(
            root_tag + self._framed(top + self._framed("".join(columns)) + bottom)
        )
        labels = [_FLAG in leaf.text for leaf in leaves]
        return [
            replace(leaf, text=leaf.text.replace(_FLAG, "")) for leaf in leaves
        ], labels

    def _article(self) -> str:
        rng = self._random
        paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]
        while rng.random() < 0.15:
            paragraph = "<{0}>{1}</{0}>".format(
                rng.choice(["div", "section"]), paragraph
            )

        def sample_text(max_words: int) -> str:
            return _FLAG + self._words(max_words)

        def render_items(template: str, max_words: int) -> str:
            return "".join(
                template.format(sample_text(max_words))
                for _ in range(rng.randint(2, 4))
            )

        builders = {
            lambda: paragraph.format(sample_text(200)): 20,
            lambda: paragraph.format(sample_text(6)): 3,
            lambda: paragraph.format(self._stressed(sample_text(60))): 2,
            lambda: paragraph.format(
                f"{sample_text(60)} <a>{self._words(4)}</a> {self._words(40)}"
            ): 3,
            lambda: "<{0}>{1}</{0}>".format(
                rng.choice(["h2", "h3", "h4"]), sample_text(8)
            ): 3,
            lambda: "<{0}>{1}</{0}>".format(
                rng.choice(["ul", "ol"]), render_items("<li>{}</li>", 25)
            ): 1,
            lambda: "<{0}>{1}</{0}>".format(
                rng.choice(["blockquote", "pre"]), sample_text(60)
            ): 1,
            lambda: "<{0}>{1}</{0}>".format(
                rng.choice(["blockquote", "section"]), render_items(paragraph, 200)
            ): 1,
            lambda: f"<table><tr>{render_items('<th>{}</th>', 3)}<tr>{render_items('<td>{}</td>', 8)}</table>": 0.5,
            lambda: self._part(
                rng.choice(
                    ["advert", "advert", "sharing", "sidebar", "form", "notice"]
                ),
                True,
            ): 3,
        }
        title = rng.choices(
            ["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>", ""],
            [6, 1, 1, 2],
        )[0]
        blocks = [
            build()
            for build in rng.choices(
                list(builders), list(builders.values()), k=rng.randint(0, 14)
            )
        ]
        blocks.insert(rng.randint(0, 2), paragraph.format(sample_text(200)))
        body = self._wrapped("".join(blocks))
        if rng.random() < 0.15:
            split_at = rng.randint(1, len(blocks))
            separator = rng.choice([self._part("advert", True), self._links(10)])
            body = f"<div>{''.join(blocks[:split_at])}</div>{separator}<div>{''.join(blocks[split_at:])}</div>"
        tail_sections = "footer", "menu", "form", "comments"
        tail = "".join(
            self._part(section, True)
            for section in tail_sections
            if rng.random() < 0.15
        )
        content = title.format(sample_text(12)) + body + tail
        if self._has_article_tag:
            return f'<article class="{self._misleading()}">{content}</article>'
        return (
            self._marked(ARTICLE_MARKUP, content, also=self._misleading())
            if rng.random() < 0.9
            else content
        )

    def _some(self, probability: float, *sections: str) -> str:
        selected = [
            section for section in sections if self._random.random() < probability
        ]
        return "".join(map(self._part, self._random.sample(selected, len(selected))))

    def _part(self, section: str, force_markup: bool = False) -> str:
        rng = self._random
        heading = rng.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(self._words(3))
        prose = rng.choice(["{}", "<p>{}</p>"]).format(
            self._stressed(self._words(rng.choice([8, 16, 30, 80])))
        )
        if section in ("menu", "sharing"):
            content = self._links(2)
            if rng.random() < 0.25:
                return content
        elif section == "header":
            content = rng.choice(["<h1>{}</h1>", "<a>{}</a>", "<p>{}</p>"]).format(
                self._words(6)
            )
            content += rng.choice(["", self._links(2)])
        elif section == "sidebar":
            teaser = "<{0}><h3><a>{{}}</a></h3><p>{{}}</p></{0}>".format(
                rng.choice(["article", "div"])
            )
            teasers = "".join(
                teaser.format(self._words(8), self._words(30))
                for _ in range(rng.randint(1, 5))
            )
            content = heading + rng.choice(
                [self._links(10), prose, prose + self._links(6), teasers]
            )
        elif section == "comments":
            templates = (
                "<div><div>{}</div><p>{}</p></div>",
                "<article><b>{}</b><p>{}</p></article>",
                "<li>{} {}</li>",
            )
            template = rng.choice(
                [*templates, "<p>{} {}</p>", "<div><p>{} {}</p></div>"]
            )
            force_markup |= not (
                template in templates[:2]
                or self._has_article_tag
                or heading
                and "<div>" in template
            )
            comments = (
                template.format(self._words(2), self._words(90))
                for _ in range(rng.randint(1, 6))
            )
            content = heading + "".join(comments)
        else:
            content = prose + rng.choice(
                ["", "", f" <a>{self._words(3)}</a>", self._links(2)]
            )
        return self._marked(
            BOILERPLATE_MARKUP[section], self._wrapped(content), force_markup
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(max_words)}</a>"
            for _ in range(self._random.randint(1, 7))
        ]
        layouts = (
            ("<ul><li>{}</ul>", "<li>"),
            ("<div>{}</div>", " "),
            ("<p>{}</p>", " | "),
        )
        template, separator = self._random.choice(layouts)
        return template.format(separator.join(links))

    def _marked(
        self,
        markup: tuple[str, str],
        content: str,
        force_markup: bool = False,
        also: str = "",
    ) -> str:
        """Wrap `content` in an element with a semantic tag, a semantic class, or neither."""
        rng = self._random
        tags, class_names = (words.split() for words in markup)
        tag = rng.choice(["div", "div", "section"])
        class_name = rng.choice(["", *_NEUTRAL_NAMES])
        if force_markup or rng.random() < self._explicitness:
            if tags and rng.random() < 0.4:
                tag = rng.choice(tags)
            else:
                class_name += f" {rng.choice(class_names)}"
        return f'<{tag} class="{class_name} {also}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        while self._random.random() < 0.25:
            content = (
                f'<div class="{self._random.choice(_NEUTRAL_NAMES)}">{content}</div>'
            )
        return content

    def _framed(self, content: str) -> str:
        class_names = self._misleading(0.1)
        return self._wrapped(
            f'<div class="{class_names}">{content}</div>' if class_names else content
        )

    def _misleading(self, probability: float = 0.2) -> str:
        """With the given probability, return boilerplate keywords to simulate misleading topic or layout classes."""
        rng = self._random
        return (
            " ".join(rng.sample(_BOILERPLATE_WORDS, rng.randint(1, 3)))
            if rng.random() < probability
            else ""
        )

    def _stressed(self, text: str) -> str:
        tag = self._random.choice(["b", "em", "i", "small", "span", "strong"])
        return f"<{tag}>{text}</{tag}>" if self._random.random() < 0.4 else text

    def _words(self, max_words: int) -> str:
        count = self._random.randint((max_words + 1) // 2, max_words)
        return " ".join(self._random.choice(self._texts).split(maxsplit=count)[:count])
