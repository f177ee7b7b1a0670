"""Reading fields out of fetched HTML and XML with built-in expressions.

Pages are regular, machine-written layouts, so each field is located by an
anchoring tag (element name plus class or id) and read with a regular
expression.  Everything runs as JVM-side column expressions; no parser
library or Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auctionlens.functions.text import col_of, utrim

# Named character references that occur in the fetched pages, with their
# characters.  '&amp;' must be decoded last.
ENTITIES = [
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&nbsp;", "\u00a0"),
    ("&middot;", "·"),
    ("&amp;", "&"),
]


def decode_entities(c) -> Column:
    out = col_of(c)
    for ent, ch in ENTITIES:
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def strip_tags(c) -> Column:
    return F.regexp_replace(col_of(c), r"<[^>]*>", "")


def without_noise(html) -> Column:
    """Drop scripts, styles and comments, whose text is never a field."""
    return F.regexp_replace(
        col_of(html), r"(?is)<(?:script\b.*?</script>|style\b.*?</style>|!--.*?-->)", ""
    )


def plain_text(fragment) -> Column:
    """Visible text of an HTML fragment: tags stripped, entities decoded, trimmed."""
    return utrim(decode_entities(strip_tags(col_of(fragment))))


def text_of(fragment) -> Column:
    """Visible text of an HTML fragment; null when nothing is left."""
    t = plain_text(fragment)
    return F.when(F.length(t) > 0, t)


def _attr(classes: tuple[str, ...], elem_id: str | None) -> str:
    """The identifying attribute as the layouts write it: the exact class
    list, or the id."""
    if elem_id:
        return f'id="{elem_id}"'
    if classes:
        return f'class="{" ".join(classes)}"'
    return ""


def open_tag(tag: str | None = None, classes: tuple[str, ...] = (), elem_id: str | None = None) -> str:
    """Regex for an opening tag carrying the given class list or id.

    Patterns start with a literal ('<span' or 'class="...'), which the
    regex engine finds with a fast substring search instead of trying every
    position of the page.
    """
    attr = _attr(classes, elem_id)
    if tag is None:
        return attr + r"[^>]*>"
    return rf"<{tag}\b[^>]*?{attr}[^>]*>"


def element_pattern(tag: str | None = None, classes: tuple[str, ...] = (), elem_id: str | None = None) -> str:
    """Regex whose group 1 is the inner HTML of such an element.

    With a tag, the element ends at the first closing tag of that name (the
    layouts never nest an element in one of the same name); without one, at
    the first closing tag of any name.
    """
    close = f"</{tag}>" if tag else "</"
    return r"(?s)" + open_tag(tag, classes, elem_id) + r"(.*?)" + close


def inner(html, tag: str | None = None, classes: tuple[str, ...] = (), elem_id: str | None = None) -> Column:
    """Inner HTML of the first matching element, or null if there is none."""
    rx = element_pattern(tag, classes, elem_id)
    return first_group(html, rx)


def inner_all(html, tag: str | None = None, classes: tuple[str, ...] = ()) -> Column:
    """Inner HTML of every matching element, in document order."""
    return F.regexp_extract_all(col_of(html), F.lit(element_pattern(tag, classes)), F.lit(1))


def field_text(html, tag: str | None = None, classes: tuple[str, ...] = (), elem_id: str | None = None) -> Column:
    return text_of(inner(html, tag, classes, elem_id))


def first_group(c, pattern: str, group: int = 1) -> Column:
    """First match's group, or null when the pattern does not match.

    The page is scanned once (regexp_substr); the group is then read from
    the short matched text.
    """
    hit = F.regexp_substr(col_of(c), F.lit(pattern))
    return F.regexp_extract(hit, pattern, group)
