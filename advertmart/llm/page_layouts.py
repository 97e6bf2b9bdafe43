"""Generate synthetic articles in common page layouts, for use when no labelled pages are available.

A layout marks its parts with semantic tags, with class names, or not at all. As on real sites, some
names are ambiguous, and some mislead: they suggest boilerplate but label the article or its sections.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TRAINING_PAGES = 700

# Maps each page part to its semantic tag (if any) and commonly used class names.
PARTS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar breadcrumbs share-links pagination"),
    "sidebar": ("aside", "sidebar widget related-posts popular"),
    "footer": ("footer", "footer site-footer legal"),
    "form": ("form", "newsletter signup search-box"),
    "notice": (None, "cookie-notice consent alert popup"),
    "advert": (None, "ad advert sponsored promo"),
    "comments": (None, "comments comment-list discussion replies"),
    "article": ("article", "article post entry-content story content main"),
}
# Modifier classes for an article or its wrapper, and section ids derived from headings.
MODIFIER_CLASSES = (
    """has-sidebar no-ads comments-open category-social tag-cookies border-bottom
    with-header has-newsletter""".split()
)
TOPICS = "discussion related-work feedback side-effects legal social-impact search sponsor".split()


class SyntheticPage:
    """A randomly generated page. ``lines`` holds the ground-truth text blocks of its article."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.marking = self.rng.choice(
            ["tags", "tags", "classes", "classes", "mixed", "none"]
        )
        self.is_table = self.marking in ("classes", "none") and self.chance(0.2)
        self.lines = []

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        letters = string.ascii_lowercase
        lengths = self.rng.choices(
            range(2, 10), k=self.rng.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.rng.choices(letters, k=length)) for length in lengths
        ).capitalize()

    def sentence(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + "." * self.chance(0.85)

    def some(self, factory, min_count: int, max_count: int) -> str:
        return "".join(factory() for _ in range(self.rng.randint(min_count, max_count)))

    def marked(self, part: str, inner_html: str, always_marked: bool = False) -> str:
        tag, classes = PARTS[part]
        markup_style = self.marking
        if markup_style == "mixed":
            markup_style = self.rng.choice(["tags", "classes", "none"])
        if markup_style == "none" and not always_marked:
            return f'<div class="x{self.rng.randrange(99)}">{inner_html}</div>'
        if markup_style == "tags" and tag:
            tag = "main" if tag == "article" and self.chance(0.2) else tag
            return f"<{tag}>{inner_html}</{tag}>"
        use_text_tag = "<" not in inner_html and self.chance(0.4)
        tag = "p" if use_text_tag else self.rng.choice(["div", "div", "section"])
        if use_text_tag and part in ("advert", "notice") and self.chance(0.4):
            tag = self.rng.choice(["span", "ins"])
        class_name = self.rng.choice(classes.split())
        if tag not in ("span", "ins") and self.chance(
            0.4 if part == "advert" else 0.15
        ):
            class_name = self.compound(class_name)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def compound(self, class_name: str) -> str:
        return "-".join(self.rng.sample([class_name, self.words(1, 1).lower()], 2))

    def misnamed(self, html: str, probability: float) -> str:
        """With the given probability, add a misleading, boilerplate-like class to the first element."""
        if not self.chance(probability):
            return html
        class_name = self.rng.choice(MODIFIER_CLASSES)
        if html.count("<p>") > 2 and self.chance(0.3):
            class_name = self.compound(
                self.rng.choice(["sidebar", "menu", "header", "footer", "form"])
            )
        return re.sub(
            r'\A(<\w+)(?: class="(.*?)")?', rf'\1 class="\2 {class_name}"', html
        )

    def links(self, max_words: int) -> str:
        def make_link() -> str:
            return f'<a href="/">{self.words(1, max_words)}</a>'

        if self.chance(0.3):
            return f"<div>{self.some(lambda: make_link() + ' | ', 2, 6)}</div>"
        return f"<ul>{self.some(lambda: f'<li>{make_link()}</li>', 2, 6)}</ul>"

    def blurb(self, max_words: int = 30) -> str:
        text = self.sentence(3, max_words) + ' <a href="/">More</a>' * self.chance(0.4)
        return self.rng.choice([text, f"<p>{text}</p>"])

    def comment(self) -> str:
        tag = self.rng.choice(
            ["div", "div", "li", "article" if self.marking == "tags" else "div"]
        )
        author_template = self.rng.choice(
            ["<div><b>{}</b></div>", "<h4>{}</h4>", '<a href="/">{}</a>', ""]
        )
        body = self.some(lambda: f"<p>{self.sentence(3, 70)}</p>", 1, 2)
        return f"<{tag}>{author_template.format(self.words(1, 3))}{body}</{tag}>"

    def part(self, name: str, probability: float, always_marked: bool = False) -> str:
        if not self.chance(probability):
            return ""
        level = self.rng.choice("234")
        heading = f"<h{level}>{self.words(1, 3)}</h{level}>" * self.chance(0.6)
        site_name_template = self.rng.choice(
            ["<div>{}</div>", '<h1><a href="/">{}</a></h1>', "<h1>{}</h1>"]
        )
        factories = {
            "header": lambda: (
                site_name_template.format(self.words(1, 3))
                + self.blurb(10) * self.chance(0.4)
                + self.part("menu", 0.6)
            ),
            "menu": lambda: self.links(2),
            "sidebar": lambda: (
                heading
                + self.some(lambda: self.blurb(50), 0, 2)
                + self.links(8) * self.chance(0.8)
            ),
            "footer": lambda: (
                self.links(2) * self.chance(0.5)
                + "&copy; " * self.chance(0.7)
                + self.blurb()
            ),
            "form": lambda: f"{heading}{self.blurb(20)}<label>{self.words(1, 2)}</label><input>",
            "notice": lambda: self.blurb(45),
            "advert": lambda: self.blurb(),
            "comments": lambda: heading + self.some(self.comment, 1, 5),
        }
        return self.marked(name, factories[name](), always_marked)

    def line(self, tag: str, text: str) -> str:
        self.lines.append(text)
        if self.chance(0.2):
            start = 0 if self.chance(0.1) else self.rng.randrange(len(text))
            text = f'{text[:start]}<a href="/">{text[start : start + 30]}</a>{text[start + 30 :]}'
        elif tag == "p" and self.chance(0.02):
            text = text.replace(" ", f' <span class="ad">{self.words(1, 6)}</span>', 1)
        return self.misnamed(f"<{tag}>{text}</{tag}>", 0.02)

    def passage(self, paragraph_tag: str) -> str:
        def make_table_row() -> str:
            tag = self.rng.choice(["td", "td", "th"])
            return (
                f"<tr>{self.some(lambda: self.line(tag, self.words(1, 4)), 2, 2)}</tr>"
            )

        def make_container(tag: str, *item_tags: str) -> str:
            def make_item() -> str:
                return self.line(self.rng.choice(item_tags), self.sentence(1, 18))

            items_html = self.some(make_item, 1, 3)
            return f"<{tag}>{items_html}</{tag}>"

        def make_boilerplate() -> str:
            name = self.rng.choice(
                ["advert", "advert", "sidebar", "menu", "form", "notice"]
            )
            return self.part(name, self.marking != "none", always_marked=True)

        def make_section() -> str:
            heading = self.line(self.rng.choice(["h2", "h3"]), self.words(1, 4))
            text = self.some(lambda: self.line("p", self.sentence(5, 80)), 1, 3)
            tag = self.rng.choice(["section", "section", "div"])
            return f'<{tag} id="{self.rng.choice(TOPICS)}">{heading}{text}</{tag}>'

        weighted_factories = [
            (0.8, make_section),
            (12, lambda: self.line(paragraph_tag, self.sentence(12, 80))),
            (4, lambda: self.line(paragraph_tag, self.sentence(1, 10))),
            (
                2,
                lambda: self.line(
                    self.rng.choice(["h2", "h3", "h4"]), self.words(1, 7)
                ),
            ),
            (
                1,
                lambda: self.line(
                    self.rng.choice(["pre", "blockquote"]), self.sentence(3, 30)
                ),
            ),
            (1, lambda: make_container(self.rng.choice(["ul", "ol"]), "li")),
            (
                1,
                lambda: make_container(
                    self.rng.choice(["blockquote", "section", "div"]), "p"
                ),
            ),
            (0.4, lambda: make_container("dl", "dt", "dd")),
            (0.4, lambda: make_container("figure", "figcaption")),
            (
                0.2,
                lambda: self.line(
                    paragraph_tag, f"{self.words(1, 9)} © {self.sentence(1, 30)}"
                ),
            ),
            (0.5, lambda: f"<table>{self.some(make_table_row, 1, 3)}</table>"),
            (2, make_boilerplate),
        ]
        weights, factories = zip(*weighted_factories)
        return self.rng.choices(factories, weights)[0]()

    def article(self) -> str:
        is_marked = self.marking in ("tags", "classes")
        headline = ""
        if self.chance(0.9):
            headline = self.line(
                self.rng.choice(["h1"] * 6 + ["h2"]), self.words(1, 12)
            )
        if is_marked and self.chance(0.3):
            headline = self.marked("header", headline)
        paragraph_tag = self.rng.choice(["p"] * 5 + ["div"])
        body = self.line(paragraph_tag, self.sentence(1, 80))
        body += self.some(lambda: self.passage(paragraph_tag), 0, 12)
        body = self.misnamed(f"<div>{body}</div>", 0.3) if self.chance(0.3) else body
        trailing_html = self.part("footer", 0.2 * is_marked) + self.part(
            "comments", 0.15 * is_marked
        )
        if headline.startswith("<h1") and self.chance(0.15):
            return headline + self.misnamed(
                self.marked("article", body + trailing_html), 0.3
            )
        return self.misnamed(
            self.marked("article", headline + body + trailing_html), 0.15
        )

    def page(self) -> str:
        def make_row(*parts: str) -> str:
            if not self.is_table:
                return "".join(parts)
            cells = (
                re.sub(r"(?s)\A<div(.*)div>\Z", r"<td\1td>", part) for part in parts
            )
            cells = (
                cell if cell.startswith("<td") else f"<td>{cell}</td>" for cell in cells
            )
            return f"<table><tr>{''.join(cells)}</tr></table>"

        leading_parts = (self.part("sidebar", 0.25), self.part("advert", 0.2))
        trailing_parts = (
            self.part("comments", 0.5),
            self.part("form", 0.2),
            self.part("sidebar", 0.4),
        )
        middle = make_row(*leading_parts, self.article(), *trailing_parts)
        wrappers = ["{}", "{}", "<div>{}</div>"]
        if self.marking in ("tags", "mixed"):
            wrappers.append("<main>{}</main>")
        top = make_row(
            self.part("notice", 0.3), self.part("header", 0.7), self.part("menu", 0.5)
        )
        bottom = make_row(
            self.part("advert", 0.2),
            self.part("footer", 0.9),
            self.part("notice", 0.15),
        )
        wrapper = self.rng.choice(wrappers)
        middle = self.misnamed(wrapper.format(middle), 0.3 * (wrapper != "{}"))
        return f"<html><body>{top}{middle}{bottom}</body></html>"


def generate_labelled_pages(
    spark: SparkSession, seeds: range = range(TRAINING_PAGES)
) -> DataFrame:
    """Return a DataFrame with the ``html`` and ``main_text`` of one synthetic page per seed."""
    layouts = [SyntheticPage(seed) for seed in seeds]
    pages = [
        {"html": layout.page(), "main_text": "\n".join(layout.lines)}
        for layout in layouts
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pages))
