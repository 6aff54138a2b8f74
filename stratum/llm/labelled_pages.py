"""Labelled web pages to train the main-text field on.

The pages are made up: templates of the ways in which sites mark up articles
and what stands around them, filled with random words. Every article block
contains :data:`ARTICLE_WORD`, which is its label; no feature looks at words.
"""

from __future__ import annotations

import random

ARTICLE_WORD = "keepword"

#: Openings of elements that hold an article; most sites name it, some don't.
_ARTICLES = [
    "<article>", "<article>", '<article class="post">', "<main>", '<main id="main"><article>', '<div class="content">',
    '<div id="content">', '<div class="post-content">', '<div class="entry-content">', '<section class="story">',
    '<div class="article-body">', '<div role="main">', '<div class="main text">', '<div class="page">', "<div>", "<section>", "",
]
_MENUS = [
    "<nav>", "<nav>", '<div class="nav">', '<div id="menu">', '<ul class="navigation">', '<div class="breadcrumbs">', '<div class="navbar">',
    '<menu>', '<div role="navigation">', '<div class="toc">',
]
_HEADERS = ["<header>", '<div class="header">', '<div id="header">', '<div class="masthead top">', '<div class="site-header">', '<div role="banner">']
_FOOTERS = ["<footer>", "<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div role="contentinfo">', '<div class="bottom legal">']
_SIDES = [
    "<aside>", "<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<div class="more recommended">',
    '<section class="popular trending">', '<div class="side column">', '<div role="complementary">', '<div class="tags">', '<div class="share social">',
]
_ADVERTS = [
    '<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div id="ad-top">', '<div class="sponsored">',
    '<div class="promo">', '<div class="banner">', '<section class="ad">', '<p class="ad">',
]
_NOTICES = [
    '<div class="cookie">', '<div id="cookie-notice">', '<div class="cookies consent">', '<div class="notice">', '<div class="gdpr banner">',
    '<div role="dialog">', '<div class="popup modal">', '<div class="alert">', '<p class="notice">', '<section class="privacy notice">', '<div class="paywall subscribe">',
]
_FORMS = ["<form>", '<form class="search">', '<form id="newsletter">', '<form class="login">', '<form action="/send"><fieldset>', '<div class="newsletter signup"><form>']
_COMMENTS = [
    '<div class="comments">', '<section id="comments">', '<ol class="comment-list">', '<div class="comment">', '<section class="comments">',
    '<div id="disqus-thread" class="discussion">', '<ul class="replies">', '<div class="reader-comments">', '<div class="responses">',
]


def _closed(opening: str, inside: str) -> str:
    tags = [part.split()[0].strip(">") for part in opening.split("<")[1:]]
    return opening + inside + "".join(f"</{t}>" for t in reversed(tags))


class _Writer:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> list[str]:
        r = self.random
        return ["".join(r.choices("abcdefghilmnoprstuvz", k=r.randint(1, 9))) for _ in range(r.randint(least, most))]

    def prose(self, label: str | None, most: int) -> str:
        words = self.words(1, self.random.choice([2, 12, most]))
        if label:
            words.insert(self.random.randint(0, len(words)), label)
        if self.random.random() < 0.1:
            at = self.random.randrange(len(words))
            words[at] = f'<a href="/x">{words[at]}</a>'
        return " ".join(words).capitalize() + self.random.choice([".", ".", ".", "!", "?", ""])

    def links(self) -> str:
        items = [f'<a href="/{i}">{" ".join(self.words(1, 3))}</a>' for i in range(self.random.randint(1, 8))]
        if self.random.random() < 0.6:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return self.random.choice([" ", " | ", "<br>"]).join(items)

    def around(self, openings: list[str]) -> str:
        """Something that isn't the article: links, a few words, or whole paragraphs."""
        r = self.random
        opening = r.choice(openings)
        form = "<form" in opening
        kinds = ["links", "words", "prose"] if not form else ["fields"]
        kind = r.choice(kinds)
        if kind == "links":
            inside = self.links()
        elif kind == "words":
            inside = r.choice(["", "&copy; 2024 ", "&middot; "]) + " ".join(self.words(1, 6)) + r.choice(["", "."])
        elif kind == "prose":
            inside = "".join(r.choice(["<p>{}</p>", "<div>{}</div>", "{}<br>"]).format(self.prose(None, 60)) for _ in range(r.randint(1, 4)))
        else:
            inside = "".join(f"<label>{' '.join(self.words(1, 3))}</label><input name=a>" for _ in range(r.randint(1, 3)))
            inside += f"<p>{self.prose(None, 15)}</p><button>{' '.join(self.words(1, 2))}</button>"
        return _closed(opening, inside)

    def article(self) -> str:
        r = self.random
        shapes = ["<p>{}</p>"] * 8 + ["<p><b>{}<br>", "<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"]
        parts = [r.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>"]).format(self.prose(ARTICLE_WORD, 10))]
        for _ in range(r.randint(1, 14)):
            parts.append(r.choice(shapes).format(self.prose(ARTICLE_WORD, 120)))
            if r.random() < 0.08:
                parts.append(self.around(r.choice([_ADVERTS, _SIDES, _FORMS, _NOTICES, _MENUS])))
        if r.random() < 0.2:
            parts.append(self.around(_COMMENTS))
        return _closed(r.choice(_ARTICLES), "".join(parts))

    def page(self) -> str:
        r = self.random
        before = [g for g, chance in ((_NOTICES, 0.3), (_HEADERS, 0.6), (_MENUS, 0.8), (_ADVERTS, 0.5), (_SIDES, 0.2), (_FORMS, 0.2)) if r.random() < chance]
        after = [g for g, chance in ((_COMMENTS, 0.4), (_SIDES, 0.5), (_ADVERTS, 0.3), (_FORMS, 0.3), (_MENUS, 0.2), (_FOOTERS, 0.9), (_NOTICES, 0.2)) if r.random() < chance]
        body = "".join(map(self.around, before)) + self.article() + "".join(map(self.around, after))
        if r.random() < 0.3:
            body = f'<div class="{r.choice(["wrapper", "container", "page", "site"])}">{body}</div>'
        return f"<!DOCTYPE html><html><head><title>{self.prose(None, 5)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 600, seed: int = 7) -> list[str]:
    """``count`` made-up pages whose article blocks contain :data:`ARTICLE_WORD`."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
