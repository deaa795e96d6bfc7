"""Derive content and boilerplate hints from an HTML element's tag, class, id and role."""

import enum
import functools
import re
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags and roles that by definition contain no article content.
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "header",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
}
_BOILERPLATE_ROLES = {
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
# Keywords for layout regions, user comments and other off-topic content.
_REGION_WORDS = {
    "aside",
    "breadcrumb",
    "breadcrumbs",
    "foot",
    "footer",
    "header",
    "masthead",
    "menu",
    "nav",
    "navbar",
    "navigation",
    "pagination",
    "side",
    "sidebar",
    "toolbar",
    "topbar",
    "widget",
}
_COMMENT_WORDS = {"comment", "comments", "replies", "reply"}
_TOPIC_WORDS = _COMMENT_WORDS | {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "advertising",
    "alert",
    "banner",
    "consent",
    "cookie",
    "cookies",
    "copyright",
    "login",
    "modal",
    "newsletter",
    "notice",
    "popup",
    "promo",
    "related",
    "share",
    "signup",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
}
# Generic container suffixes, which say nothing about an element's purpose.
_CONTAINER = re.compile(
    "(?:area|bar|block|body|box|container|content|inner|item|list|section|slot|text|thread|wrap|wrapper)$"
)
# Names that identify the article by an exact match on tag, class, id, role or itemprop.
_ARTICLE_NAMES = {
    "article",
    "articlebody",
    "article-body",
    "entry-content",
    "post-content",
    "post-body",
}
# Classes such as has-sidebar describe the surrounding layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateSignal(enum.IntEnum):
    """How strongly the markup indicates that an element is boilerplate.

    The last word of a class or id determines the signal: siteFooter is a layout ``REGION`` and commentlist is
    an unrelated ``TOPIC``. A keyword in any other position, as in side-effects, is only a ``HINT``.
    """

    NONE, HINT, REGION, TOPIC, CERTAIN = range(5)


class MarkupHints(NamedTuple):
    """Classification hints from an element's markup.

    ``is_only_that`` is set if the signal is ``CERTAIN`` or a whole name, not just its last word, is a topic keyword.
    """

    doubt: BoilerplateSignal = BoilerplateSignal.NONE
    is_only_that: bool = False
    is_main: bool = False
    is_article: bool = False


@functools.lru_cache(maxsize=256)
def marks_of(tag: str, attributes: str, in_area: bool) -> MarkupHints:
    """Return the markup hints for an element.

    ``in_area`` means it is inside an article or main area, where a header contains the title and is not boilerplate.
    """
    if tag in ("html", "body", "main"):
        return MarkupHints(is_main=tag == "main")
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    if (
        is_hidden
        or values.get("role") in _BOILERPLATE_ROLES
        or tag in _BOILERPLATE_TAGS - {"header" if in_area else ""}
    ):
        return MarkupHints(BoilerplateSignal.CERTAIN, True)
    classes = values.get("class", "").split()
    element_id = values.get("id", "")
    names = {
        name.lower()
        for name in (
            tag,
            *classes,
            element_id,
            values.get("role", ""),
            values.get("itemprop", ""),
        )
    }
    # Section and heading ids often repeat the title, so they can match keywords by accident.
    signals = (
        [_classify_name(element_id, in_area, is_title=tag == "section")]
        if tag not in HEADINGS
        else []
    )
    signals += [
        BoilerplateSignal.REGION if tag == "form" else BoilerplateSignal.NONE,
        *(_classify_name(name, in_area) for name in classes),
    ]
    return MarkupHints(
        max(signals),
        not names.isdisjoint(_TOPIC_WORDS),
        "main" in names,
        not names.isdisjoint(_ARTICLE_NAMES),
    )


def _classify_name(
    name: str, in_area: bool, is_title: bool = False
) -> BoilerplateSignal:
    keywords = (
        _COMMENT_WORDS
        if is_title and in_area
        else (_TOPIC_WORDS | _REGION_WORDS) - {"header" if in_area else ""}
    )
    words = (
        word.lower()
        for word in _WORD.findall("" if name.startswith(_LAYOUT_PREFIXES) else name)
    )
    words = list(
        filter(
            None,
            (word if word in keywords else _CONTAINER.sub("", word) for word in words),
        )
    )
    if keywords.isdisjoint(words):
        return BoilerplateSignal.NONE
    if words[-1] not in keywords:
        return BoilerplateSignal.HINT
    return (
        BoilerplateSignal.TOPIC
        if words[-1] in _TOPIC_WORDS
        else BoilerplateSignal.REGION
    )
