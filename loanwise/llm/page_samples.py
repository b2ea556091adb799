"""Labelled pages to train the content model on, written from random layouts.

Elements that hold article text carry the attribute ``data-article``.  The
words mean nothing; the model sees only tags, names, lengths and links.
"""

from __future__ import annotations

import random

ARTICLES = ["<article>", '<div class="post-content">', '<div id="content">', "<main>", '<section class="story">',
            '<div class="entry">', '<div id="articleBody">', '<article class="post">', "<div>"]
MENUS = ["<nav>", '<div class="menu">', '<div id="navbar">', '<ul class="breadcrumb">', "<div>"]
HEADS = ["<header>", '<div class="masthead">', '<div id="header">', '<div class="banner">']
SIDES = ["<aside>", '<div class="sidebar">', '<div class="related">', '<section id="widget">']
ADVERTS = ['<div class="ad">', '<div class="sponsored">', '<div id="promo">', '<aside class="advert">']
NOTICES = ['<div class="cookie-notice">', '<div role="alert">', '<div id="consent">', '<div class="popup">']
COMMENTS = ['<section class="comments">', '<div id="comments">', '<ul class="replies">', '<div class="comment">']
FOOTS = ["<footer>", '<div id="footer">', '<div class="copyright">']
SHARES = ['<div class="share">', '<ul class="social">']


def _words(r: random.Random, least: int, most: int) -> str:
    return " ".join("".join(r.choices("aeinorstl", k=r.randint(2, 9))) for _ in range(r.randint(least, most)))


def _prose(r: random.Random) -> str:
    return " ".join(_words(r, 3, 18).capitalize() + r.choice("....!?") for _ in range(r.randint(1, 6)))


def _within(opening: str, inside: str) -> str:
    return f"{opening}{inside}</{opening[1:-1].split()[0]}>"


def _links(r: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="#">{_words(r, 1, 4)}</a></li>' for _ in range(r.randint(2, 9))) + "</ul>"


def _blurb(r: random.Random) -> str:
    return r.choice([_links(r), _prose(r), f"<p>{_prose(r)}</p>", f'<p>{_words(r, 1, 5)}</p><a href="#">More</a>'])


def _article(r: random.Random) -> str:
    title = f"<h1 data-article>{_words(r, 2, 9)}</h1>"
    parts = [r.choice([title, title, f"<header>{title}</header>"])]
    for _ in range(r.randint(1, 12)):
        parts.append(r.choices([
            f"<p data-article>{_prose(r)}</p>",
            f"<h2 data-article>{_words(r, 1, 6)}</h2>",
            "<ul>" + "".join(f"<li data-article>{_words(r, 2, 12)}</li>" for _ in range(r.randint(2, 5))) + "</ul>",
            f"<blockquote data-article>{_prose(r)}</blockquote>",
            f'<p data-article>{_words(r, 3, 9)} <a href="#">{_words(r, 1, 3)}</a> {_prose(r)}</p>',
            f"<pre data-article>{_words(r, 3, 20)}</pre>",
            f"<p data-article>{_words(r, 1, 4).capitalize()}{r.choice(['', '.'])}</p>",
            f"<p data-article>{_words(r, 10, 150)}</p>",
        ], [12, 2, 1, 1, 2, 0.5, 4, 1.5])[0])
    for opening in (r.choice(ADVERTS), r.choice(SHARES), r.choice(SIDES)):
        if r.random() < 0.25:
            parts.insert(r.randint(1, len(parts)), _within(opening, _blurb(r)))
    if r.random() < 0.2:
        parts.append(_within(r.choice(COMMENTS), "".join(f"<p>{_prose(r)}</p>" for _ in range(r.randint(1, 5)))))
    return _within(r.choice(ARTICLES), "".join(parts))


def labelled_pages(count: int = 200, seed: int = 0) -> list[str]:
    """``count`` random pages; the same seed gives the same pages."""
    r = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_within(r.choice(kind), _blurb(r)) for kind in (NOTICES, HEADS, ADVERTS, SIDES) if r.random() < 0.4]
        before.insert(r.randint(0, len(before)), _within(r.choice(MENUS), _links(r)))
        after = [_within(r.choice(kind), _blurb(r)) for kind in (ADVERTS, SIDES, NOTICES) if r.random() < 0.3]
        if r.random() < 0.5:
            said = "".join(f"<div><p>{_prose(r)}</p></div>" for _ in range(r.randint(1, 6)))
            after.insert(0, _within(r.choice(COMMENTS), said))
        if r.random() < 0.4:
            after.append(f"<form><label>{_words(r, 1, 4)}</label><p>{_prose(r)}</p><button>{_words(r, 1, 2)}</button></form>")
        after.append(_within(r.choice(FOOTS), _blurb(r)))
        body = "".join(before) + _article(r) + "".join(after)
        pages.append("<body>" + r.choice([body, f'<div class="wrapper">{body}</div>']) + "</body>")
    return pages
