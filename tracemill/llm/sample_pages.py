"""Labelled web pages for training: invented articles in the common layouts of the web.

A page is drawn from a small grammar: an article inside one of the usual
containers, and around it (sometimes inside it) menus, headers, footers,
sidebars, notices, adverts, forms and reader comments, under the tags, classes
and ids that such parts go by.
"""

from __future__ import annotations

import random
from typing import NamedTuple

_SYLLABLES = "an be co da el fi go ha in jo ka le mi no or pe ra se ti um va we".split()


class Page(NamedTuple):
    html: str
    main: set[str]      # texts of the article's blocks


#: Ways to mark up each part of a page that is no article text: (tag, attribute values).
PARTS = {
    "menu": [("nav", ""), ("nav", "main-nav"), ("div", "menu"), ("div", "navbar"), ("ul", "navigation"),
             ("div", "breadcrumbs"), ("div", "topnav"), ("div", "pagination"), ("div", "toc")],
    "header": [("header", ""), ("div", "header"), ("div", "masthead"), ("header", "site-header"), ("div", "top-bar")],
    "footer": [("footer", ""), ("div", "footer"), ("footer", "site-footer"), ("div", "copyright"), ("div", "bottom")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("aside", "sidebar"), ("div", "related"), ("div", "widget"),
                ("div", "popular"), ("section", "recommended"), ("div", "share"), ("div", "tags"), ("div", "social")],
    "notice": [("div", "cookie-notice"), ("div", "notice"), ("div", "alert"), ("div", "consent"), ("div", "banner"),
               ("div", "paywall"), ("div", "popup"), ("div", "modal")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("aside", "promo"),
               ("div", "advertisement"), ("section", "ad-slot"), ("ins", "adsbygoogle")],
    "form": [("form", ""), ("form", "search"), ("div", "newsletter"), ("form", "login"), ("div", "subscribe"),
             ("form", "contact")],
    "comments": [("section", "comments"), ("div", "comments"), ("div", "comment-list"), ("ol", "commentlist"),
                 ("div", "discussion"), ("div", "replies"), ("section", "responses"), ("div", "disqus-thread")],
}
CONTAINERS = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"),
              ("div", "post-body"), ("div", "entry-content"), ("div", "article-body"), ("section", "story"),
              ("div", "text"), ("", "")]


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize()


def _wrap(rng: random.Random, tag: str, name: str, inner: str) -> str:
    if not tag:
        return inner
    return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"


def _part(rng: random.Random, kind: str) -> str:
    tag, name = rng.choice(PARTS[kind])
    if kind in ("menu", "sidebar") and rng.random() < 0.8 or kind == "footer" and rng.random() < 0.3:
        inner = "".join(f'<li><a href="/{k}">{_words(rng, 1, 4)}</a></li>' for k in range(rng.randint(2, 7)))
        inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 3)}</label><input name=q><p>{_words(rng, 2, 12)}.</p><button>Go</button>"
    elif kind == "comments":
        item = "li" if tag == "ol" else "div"
        inner = "".join(f"<{item}><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 60)}.</p></{item}>"
                        for _ in range(rng.randint(1, 5)))
        inner = (f"<h3>{_words(rng, 1, 3)}</h3>" if rng.random() < 0.5 and item == "div" else "") + inner
    else:
        text = ("&copy; " if kind == "footer" else "") + _words(rng, 2, 30) + "."
        inner = text if rng.random() < 0.6 else f"<p>{text}</p>" if rng.random() < 0.7 else f"<h2>{text}</h2>"
    return _wrap(rng, tag, name, inner)


def labelled_page(rng: random.Random) -> Page:
    main: set[str] = set()

    def block(tag: str, least: int, most: int) -> str:
        text = _words(rng, least, most) + rng.choice([".", ".", "", "!"])
        main.add(text)
        if rng.random() < 0.2:
            head, _, rest = text.partition(" ")
            text = f'<b>{head}</b> {rest}' if rest else f'<a href="/x">{head}</a>'
        return f"<{tag}>{text}</{tag}>" if tag != "p" or rng.random() < 0.85 else f"<p>{text}<br>"

    body = [block("h1", 1, 14)] if rng.random() < 0.85 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.choices(["p", "h2", "li", "blockquote", "td", "pre", "div"], [20, 2, 2, 1, 1, 0.5, 1.5])[0]
        if kind == "li":
            body.append("<ul>" + "".join(block("li", 1, 20) for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind == "td":
            body.append("<table><tr>" + "".join(block("td", 1, 5) for _ in range(3)) + "</tr></table>")
        else:
            body.append(block(kind, 1, 70))
    for kind in ("advert", "sidebar", "form", "notice"):
        if rng.random() < 0.15:
            body.insert(rng.randint(0, len(body)), _part(rng, kind))
    if rng.random() < 0.15:
        body.append(_part(rng, "comments"))
    article = _wrap(rng, *rng.choice(CONTAINERS), "".join(body))
    before = [_part(rng, kind) for kind in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.45]
    after = [_part(rng, kind) for kind in ("advert", "comments", "sidebar", "form", "notice", "menu", "footer")
             if rng.random() < 0.45]
    if rng.random() < 0.3:
        rng.shuffle(before)
    return Page("<html><head><title>" + _words(rng, 2, 6) + "</title></head><body>" + "".join(before) + article
                + "".join(after) + "</body></html>", main)
