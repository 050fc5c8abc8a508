"""Labelled web pages to train the main-text extractor on.

The pages are made up: layouts that are common on the web, filled with invented
words.  Elements that belong to the article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", "div.content", "div.post-body", "div.entry", "section.story", "div#article-text", "div.article__body", "article.post"]
#: Elements around and inside articles that are not part of the text, as tag and class.
ASIDE = {
    "menu": ["nav", "ul.menu", "div.navbar", "div#navigation", "nav.breadcrumb", "div.topnav"],
    "head": ["header", "div.header", "div#masthead", "header.site-header"],
    "foot": ["footer", "div.footer", "div#footer", "footer.site-footer", "div.copyright"],
    "text": [
        "div.ad", "div.ads", "div.advert", "div.advertisement", "aside", "aside.sidebar", "div.sidebar", "div.promo", "div.sponsored",
        "div.banner", "div.cookie-notice", "div.consent", "div.notice", "div.newsletter", "div.popup", "div.related", "div.widget",
        "div.alert", "div.disclaimer", "div.subscribe", "section.related",
    ],
    "talk": ["div.comments", "section.comments", "ol.commentlist", "div#comments", "div.comment", "div.replies", "div#disqus_thread"],
    "form": ["form", "form.search", "div.login", "form.contact"],
    "share": ["div.share", "ul.social", "div.tags", "div.pagination"],
}
SYLLABLES = "an ba ce da el fi go ha in jo ka le mi no or pa qui re sa tu un ve wi xe yo zu ßen é ción über".split()


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize()


def _open(kind: str, main: bool = False) -> tuple[str, str]:
    tag, _, name = kind.replace("#", ".#").partition(".")
    attribute = f' id="{name[1:]}"' if name.startswith("#") else f' class="{name}"' if name else ""
    return f"<{tag}{attribute}{' data-main' if main else ''}>", f"</{tag}>"


def _other(rng: random.Random, sort: str) -> str:
    start, end = _open(rng.choice(ASIDE[sort]))
    if sort in ("menu", "share"):
        inner = "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))
        inner = inner if "ul" in start else f"<ul>{inner}</ul>"
    elif sort == "head":
        inner = f'<a href="/">{_words(rng, 1, 3)}</a><p>{_words(rng, 2, 8)}</p>' if rng.random() < 0.6 else f"<h1>{_words(rng, 1, 3)}</h1>"
    elif sort == "foot":
        inner = f"&copy; {_words(rng, 1, 3)} &middot; {_words(rng, 2, 12)}."
    elif sort == "form":
        inner = f"<label>{_words(rng, 1, 3)}</label><input name=q><button>{_words(rng, 1, 2)}</button>"
    elif sort == "talk":
        inner = f"<h3>{_words(rng, 1, 2)}</h3>" + "".join(f"<div><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 40)}.</p></div>" for _ in range(rng.randint(1, 4)))
    else:
        inner = rng.choice(["{}.", "<p>{}.</p>", "<h3>{}</h3>"]).format(_words(rng, 3, 25))
    return start + inner + end


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 9)):
        chance = rng.random()
        if chance < 0.72:
            parts.append(f"<p>{_words(rng, 1, 90)}.</p>")
        elif chance < 0.8:
            parts.append(f"<h2>{_words(rng, 1, 6)}</h2>")
        elif chance < 0.86:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(3)) + "</ul>")
        elif chance < 0.9:
            parts.append(f"<blockquote>{_words(rng, 5, 30)}.</blockquote>")
        elif chance < 0.93:
            parts.append(f"<p><b>{_words(rng, 2, 12)}.<br>")  # left open, as on many pages
        elif chance < 0.95:
            parts.append(f"<table><tr><td>{_words(rng, 1, 4)}</td><td>{_words(rng, 1, 4)}</td></tr></table>")
        else:
            parts.append(f"</div>{_other(rng, rng.choice(['text', 'share', 'talk']))}<div data-main>")
    return "<div data-main>" + "".join(parts) + "</div>"


def labelled_pages(count: int = 500, seed: int = 5) -> list[str]:
    """``count`` whole pages."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        start, end = _open(rng.choice(MAIN))
        before = [_other(rng, s) for s in ("menu", "head", "text", "text", "form") if rng.random() < 0.5]
        after = [_other(rng, s) for s in ("share", "talk", "text", "form", "menu") if rng.random() < 0.4]
        rng.shuffle(before)
        foot = _other(rng, "foot") if rng.random() < 0.9 else ""
        pages.append(f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{''.join(before)}{start}{_article(rng)}{end}{''.join(after)}{foot}</body></html>")
    return pages
