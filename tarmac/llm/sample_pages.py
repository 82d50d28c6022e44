"""Made-up web pages with known main text, on which the block labeller is trained."""

from __future__ import annotations

import numpy as np

#: Class names of page parts, as sites commonly write them.
CONTENT_NAMES = "content article post entry story body text main-content post-content entry-content article-body page".split()
CHROME_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs tabs toc".split(),
    "header": "header masthead top topbar site-header logo branding".split(),
    "footer": "footer site-footer bottom copyright legal colophon".split(),
    "aside": "sidebar side widget related recommended popular trending more tags share social author-box".split(),
    "ad": "ad ads advert advertisement banner sponsored sponsor promo promotion adsense".split(),
    "notice": "cookie cookies notice consent gdpr alert popup modal newsletter subscribe paywall".split(),
    "form": "form search login signup contact register".split(),
    "comments": "comments comment replies reply responses discussion disqus reader-comments".split(),
}
CHROME_WORDS = "Home About Contact Login Subscribe Accept cookies Privacy Terms Advertisement Sponsored Share Reply Copyright © rights reserved Menu Search Next Related".split()
CONTENT_TAGS = "p p p p p p h2 h3 li blockquote pre td figcaption div".split()


def sentence(rng: np.random.Generator, most: int, known: float = 0.0) -> str:
    """Words of random letters, so that the labeller learns no vocabulary but the page furniture's."""
    ends = np.cumsum(rng.integers(1, 9, int(rng.integers(1, most + 1)))).tolist()
    letters = rng.integers(97, 123, ends[-1], dtype=np.uint8).tobytes().decode()
    words = [letters[a:b] for a, b in zip([0, *ends], ends)]
    if known:
        words = [CHROME_WORDS[int(pick * len(CHROME_WORDS) / known)] if pick < known else word for pick, word in zip(rng.random(len(words)), words)]
    return " ".join(words).capitalize() + (".", "", ".", "!", "?")[int(rng.integers(5))]


def chrome(rng: np.random.Generator, kind: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of one part that is not main text."""
    names = [f".{word}" for word in str(rng.choice(CHROME_NAMES[kind])).split("-")]
    tag = kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else str(rng.choice(["div", "div", "section", "ul"]))
    path = (tag, *(names if tag in ("div", "section", "ul") or rng.random() < 0.5 else []))
    found = []
    for _ in range(int(rng.integers(1, 9)) if kind in ("nav", "comments", "aside") else int(rng.integers(1, 3))):
        text = sentence(rng, 3 if kind == "nav" else 40, rng.choice([0, 0, 0.2, 0.6]))
        inner = ("ul", "li") if kind == "nav" and rng.random() < 0.7 else (str(rng.choice(["p", "div", "span", "li", "h3"])),) if rng.random() < 0.6 else ()
        found.append((path + inner, text, len(text) if kind == "nav" or rng.random() < 0.3 else 0))
    return found


def sample_page(rng: np.random.Generator) -> tuple[list[tuple[tuple[str, ...], str, int]], list[int]]:
    """Blocks (path, text, linked characters) of a page, and 1 for each that is main text."""
    blocks, labels = [], []

    def add(parts: list, label: int, around: tuple[str, ...] = ()) -> None:
        blocks.extend((("page", "html", "body", *around, *path), text, linked) for path, text, linked in parts)
        labels.extend([label] * len(parts))

    if rng.random() < 0.9:
        blocks.append((("page", "html", "head", "title"), sentence(rng, 12), 0))
        labels.append(0)
    outer = ("div", *(f".{x}" for x in rng.choice(["wrapper", "container", "page", "site"], 1))) if rng.random() < 0.3 else ()
    for kind in rng.permutation(["header", "nav", "ad", "notice", "aside", "form"])[: rng.integers(0, 5)]:
        add(chrome(rng, str(kind)), 0, outer)
    style = rng.random()
    names = tuple(f".{word}" for word in str(rng.choice(CONTENT_NAMES)).split("-"))
    inside = outer + (("article",) if style < 0.5 else ("main",) if style < 0.6 else ("main", "article") if style < 0.7 else ("div", *names))
    if rng.random() < 0.2 and style < 0.7:
        inside += ("div", *names)
    if rng.random() < 0.8:
        add([(("h1",), sentence(rng, 14), 0)], 1, inside)
    for _ in range(int(rng.choice([1, 3, 8, 20]) * rng.random()) + (style >= 0.5)):
        if rng.random() < 0.05:
            add(chrome(rng, str(rng.choice(["ad", "aside", "notice", "nav", "form"]))), 0, inside)
        tag = str(rng.choice(CONTENT_TAGS))
        text = sentence(rng, int(rng.choice([4, 20, 80])), float(rng.choice([0, 0, 0, 0.05])))
        path = {"li": ("ul", "li"), "td": ("table", "tr", "td"), "figcaption": ("figure", "figcaption")}.get(tag, (tag,) if rng.random() < 0.97 else ())
        add([(path, text, len(text) // 3 if rng.random() < 0.1 else 0)], 1, inside)
    if rng.random() < 0.3:
        add(chrome(rng, "comments"), 0, inside if rng.random() < 0.5 else outer)
    for kind in rng.permutation(["footer", "footer", "aside", "ad", "nav", "form", "notice"])[: rng.integers(0, 4)]:
        add(chrome(rng, str(kind)), 0, outer)
    return blocks, labels
