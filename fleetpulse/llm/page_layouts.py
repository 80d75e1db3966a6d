"""Generate synthetic pages with known main text in varied layouts, so the extractor generalizes to unseen sites.

A labelled crawl is dominated by a few templates. These pages cover layouts it may lack: semantic markup, divs with and
without class names, tables, form wrappers, bare fragments, split articles, and notices, ads and comments in and around
the article. The words are random filler, since no feature depends on them.
"""

import random
import string
from collections.abc import Callable

from fleetpulse.llm.page_features import TAG_TO_REGION, REGION_KEYWORDS

_REGION_TO_TAG = {region: tag for tag, region in reversed(TAG_TO_REGION.items())}

# (page wrapper, row wrapper) pairs. The row wrapper is applied to each of the top, column and bottom rows.
_WRAPPER_TEMPLATES = [
    ("{}", "{}"),
    ("{}", "{}"),
    ("<div>{}</div>", "<div>{}</div>"),
    ("<form>{}</form>", "{}"),
    ('<div id="sidebar-grid">{}</div>', "{}"),
    ("<table>{}</table>", "<tr><td>{}</td></tr>"),
]


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the synthetic page generated from ``seed``."""
    generator = _SyntheticPageGenerator(seed)
    (generate,) = generator.random.choices(
        [generator.page, generator.fragment, generator.lone_part], [92, 5, 3]
    )
    return generate(), "\n".join(generator.main_lines)


class _SyntheticPageGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "mixed", "mixed", "nameless"]
        )
        self.is_in_article = False
        self.main_lines: list[str] = []

    def page(self) -> str:
        headline = self.words(3, 10)
        article = self.maybe(0.96, lambda: self.article(headline))
        before = self.maybe(0.15, self.notice)
        after = self.some((0.5, self.comments), (0.2, self.teasers))
        columns = [article and before + article + after, self.maybe(0.6, self.sidebar)]
        content = self.part("content", "{}", "main")
        columns[0] = self.random.choice(
            ["{}", "<div>{}</div>", "<main>{}</main>", content]
        ).format(columns[0])
        self.random.shuffle(columns)
        grid = self.random.choice(
            [
                "{}{}",
                "{}{}",
                "<div>{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        above = self.some(
            (0.7, self.head), (0.7, self.menu), (0.3, self.notice), (0.4, self.advert)
        )
        below = self.some(
            (0.3, self.advert), (0.3, self.tools), (0.2, self.notice), (0.85, self.foot)
        )
        page_wrapper, row_wrapper = self.random.choice(_WRAPPER_TEMPLATES)
        body = page_wrapper.format(
            "".join(map(row_wrapper.format, (above, grid.format(*columns), below)))
        )
        body = article if self.chance(0.1) else body
        title = self.random.choice(
            [headline, f"{headline} | {self.words(1, 2)}", self.words(1, 5)]
        )
        return self.random.choice(
            [f"<html><head><title>{title}</title></head><body>{body}</body></html>"] * 9
            + [body]
        )

    def fragment(self) -> str:
        """Generate text with no headline or boilerplate, as found in feeds and plain-text pages."""
        if self.chance(0.3):
            self.main_lines.append(
                self.random.choice([self.sentences(1, 6), self.words(1, 6)])
            )
            return self.main_lines[0]
        tag = self.random.choice(["p", "p", "div"])
        generate = self.random.choice([self.sentences] * 2 + [self.words])
        wrapper = self.random.choice(
            ["{}", "<html><body>{}</body></html>", "<div>{}</div>"]
        )
        return wrapper.format(self.repeat(1, 4, lambda: self.main(tag, generate(1, 6))))

    def lone_part(self) -> str:
        """Generate a page with a single named boilerplate region and no main text, as found in a frame."""
        self.style = self.random.choice(["semantic", "named"])
        return self.random.choice(
            [self.notice, self.comments, self.advert, self.foot, self.menu]
        )()

    def article(self, headline: str) -> str:
        self.is_in_article, heading_tag = True, self.random.choice(
            ["h1", "h1", "h1", "h2"]
        )
        header = self.maybe(0.85, lambda: self.main(heading_tag, headline))
        header = (
            self.part("head", header)
            if self.style != "nameless" and self.chance(0.25)
            else header
        )
        tag = self.random.choice(["p"] * 6 + ["div"])
        sections = [
            self.section(tag) for _ in range(self.random.choice([1, 1, 1, 2, 4]))
        ]
        body = "".join(
            map(
                self.random.choice(
                    ["{}", "{}", "<section>{}</section>", "<div>{}</div>"]
                ).format,
                sections,
            )
        )
        if self.style != "nameless":
            body += self.some(
                (0.15, self.tools),
                (0.1, self.foot),
                (0.15, self.comments),
                (0.1, self.menu),
            )
        layouts = [self.part("content", header + body)] * 6 + [
            header + self.part("content", body),
            header + body,
        ]
        layouts += [f"<article>{header}{body}</article>"] * 2
        self.is_in_article = False
        if self.style == "semantic" and self.chance(0.15):
            rest = self.repeat(1, 5, lambda: self.main(tag, self.sentences(1, 6)))
            return f"<article>{header}{body}</article>{self.maybe(0.7, self.advert)}<article>{rest}</article>"
        return self.random.choice([*layouts, f"<div>{header}{body}</div>"])

    def section(self, tag: str) -> str:
        def generate_items(item_tag: str) -> str:
            return self.repeat(2, 4, lambda: self.main(item_tag, self.words(1, 9)))

        generator_weights = {
            lambda: self.main(tag, self.sentences(1, 6)): 10,
            lambda: self.main(
                tag, self.words(1, 12) + self.random.choice([".", ""])
            ): 3,
            lambda: self.main(tag, f"Copyright {self.words(1, 20)}."): 0.7,
            lambda: self.main(
                self.random.choice(["h2", "h3", "h4"]), self.words(1, 7)
            ): 2,
            lambda: self.main("h2", f"Related {self.words(1, 3)}"): 0.05,
            lambda: self.random.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(
                generate_items("li")
            ): 1,
            lambda: f"<blockquote>{self.main('p', self.sentences(1, 2))}</blockquote>": 0.5,
            lambda: self.main(
                self.random.choice(["pre", "blockquote"]), self.words(3, 30)
            ): 0.7,
            lambda: f"<table><tr>{generate_items('th')}</tr><tr>{generate_items('td')}</tr></table>": 0.5,
            lambda: f"<dl>{generate_items('dt')}{generate_items('dd')}</dl>": 0.2,
            lambda: f"<figure><img src=x>{self.main('figcaption', self.words(3, 12))}</figure>": 0.4,
            self.random.choice(
                [self.advert, self.sidebar, self.tools, self.notice]
            ): self.style
            != "nameless",
        }
        sampled = self.random.choices(
            list(generator_weights),
            list(generator_weights.values()),
            k=self.random.randint(1, 8),
        )
        return "".join(generate() for generate in sampled)

    def main(self, tag: str, text: str) -> str:
        self.main_lines.append(text)
        words = text.split(" ")
        if self.chance(0.25):
            start = self.random.randrange(len(words))
            span = slice(start, start + self.random.randint(1, 5))
            words[span] = [f"<a href=x>{' '.join(words[span])}</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def head(self) -> str:
        template = self.random.choice(
            [
                "<h1><a href=x>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a href=x>{}</a>",
            ]
        )
        tagline = self.maybe(
            0.5,
            lambda: f"<p>{self.random.choice([self.words(2, 9), self.sentences(1, 1)])}</p>",
        )
        return self.part(
            "head",
            template.format(self.words(1, 3)) + tagline + self.maybe(0.4, self.menu),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def notice(self) -> str:
        text = self.random.choice(["We use cookies. ", ""]) + self.sentences(1, 3)
        return self.part("notice", self.paragraph(text) + "<button>OK</button>")

    def advert(self) -> str:
        label = self.random.choice(["", "", "<p>Advertisement</p>"])
        link = self.maybe(0.4, lambda: self.link(1, 4))
        return self.part("advert", label + self.paragraph(self.sentences(1, 3)) + link)

    def tools(self) -> str:
        form = f"{self.paragraph(self.sentences(1, 2))}<label>{self.words(1, 3)}</label><input>"
        return self.part("tools", self.random.choice([form, self.links(1, 1)]))

    def sidebar(self) -> str:
        teasers = self.repeat(
            0,
            3,
            lambda: self.maybe(0.6, lambda: self.link(3, 9))
            + f"<p>{self.sentences(1, 3)}</p>",
        )
        return self.part(
            "sidebar",
            self.heading() + teasers + self.maybe(0.7, lambda: self.links(2, 9)),
        )

    def teasers(self) -> str:
        template = self.random.choice(["<article>{}</article>", "<div>{}</div>"])
        items = self.repeat(
            1,
            4,
            lambda: template.format(
                f"<h2>{self.link(3, 9)}</h2><p>{self.sentences(1, 2)}</p>"
            ),
        )
        return self.part("sidebar", self.heading("Related") + items)

    def comments(self) -> str:
        template = self.random.choice(
            ["<article>{}</article>", "<li>{}</li>", "{}", self.part("comment", "{}")]
        )

        def generate_comment() -> str:
            author = self.maybe(0.8, lambda: self.paragraph(self.words(1, 3)))
            reply = self.maybe(0.4, lambda: "<a href=x>Reply</a>")
            return template.format(f"{author}<p>{self.sentences(1, 4)}</p>{reply}")

        return self.part(
            "comment", self.heading("Comments") + self.repeat(1, 6, generate_comment)
        )

    def foot(self) -> str:
        line = self.random.choice(["© ", ""]) + self.random.choice(
            [self.words(2, 8), self.sentences(1, 3)]
        )
        return self.part(
            "foot",
            self.some(
                (1, lambda: self.paragraph(line)), (0.5, lambda: self.links(1, 2))
            ),
        )

    def part(self, region: str, inner_html: str, tag: str | None = None) -> str:
        """Wrap ``inner_html`` in the markup that this page's style uses for ``region``."""
        styles = ["semantic", "named"] + ["nameless"] * 2 * (not self.is_in_article)
        style = self.random.choice(styles) if self.style == "mixed" else self.style
        if style == "semantic" and (tag := tag or _REGION_TO_TAG.get(region)):
            return f"<{tag}>{inner_html}</{tag}>"
        if style == "nameless" and self.chance(0.2):
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        tag = self.random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{"" if style == "nameless" else self.random.choice(REGION_KEYWORDS[region])}">{inner_html}</{tag}>'

    def heading(self, *common_titles: str) -> str:
        level = self.random.randint(2, 4)
        return self.maybe(
            0.7,
            lambda: f"<h{level}>{self.random.choice([self.words(1, 4), *common_titles])}</h{level}>",
        )

    def paragraph(self, text: str) -> str:
        link = self.maybe(0.25, lambda: f"{self.link(1, 4)} ")
        return self.random.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(
            link + text
        )

    def links(self, min_words: int, max_words: int) -> str:
        tag, item_template = self.random.choice(
            [("ul", "<li>{}</li>"), ("div", "{} | "), ("p", "{} ")]
        )
        return f"<{tag}>{self.repeat(2, 6, lambda: item_template.format(self.link(min_words, max_words)))}</{tag}>"

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a href=x>{self.words(min_words, max_words)}</a>"

    def sentences(self, min_count: int, max_count: int) -> str:
        return self.repeat(
            min_count, max_count, lambda: f"{self.words(3, 18)}. "
        ).strip()

    def words(self, min_count: int, max_count: int) -> str:
        count = self.random.randint(min_count, max_count)
        return " ".join(
            "".join(self.random.choices(string.ascii_lowercase, k=5))
            for _ in range(count)
        )

    def repeat(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Run each generator with its given probability and concatenate the results in random order."""
        return "".join(
            self.maybe(*option) for option in self.random.sample(options, len(options))
        )

    def maybe(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
