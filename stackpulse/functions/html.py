"""Visible text of an HTML body, as a Spark column expression.

The body is split on markup (comments, script and style elements with their
content, and tags), so markup separates text pieces.  Each piece has its
character references decoded once, is trimmed of white space (Unicode spaces
included), and non-empty pieces are joined with one space.  A null body gives
the empty string.

Everything runs inside the JVM as built-in string and higher-order functions.
Splitting, rather than matching a repeated group of tags, keeps the regular
expression's stack depth constant, so a body of 20,000 consecutive tags is
as safe as a short one.

No part of the scan looks in vain for an end that isn't there, so its time
grows with the length of the body: comments, scripts and styles are opened only
where one of their ends still follows, and what comes after the last '>' of the
body is text.  Such openings are marked with U+FFFF, a code point that is never
a character and that Unicode leaves to programs for uses like this one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\uffff"
# What opens a region without tags, after its '<', and how the region ends.
REGIONS = (("!--", "-->"), (r"script\b", r"</script\s*+>"), (r"style\b", r"</style\s*+>"))

# A marked region up to its end, then a tag: '<' and a letter, '/', '!' or '?',
# up to the next '>' outside quotes.  The last alternative takes a tag with an
# unbalanced quote up to its first '>'.
MARKUP = (
    "(?is)" + "|".join(f"<{MARK}{opens}.*?{ends}" for opens, ends in REGIONS)
    + r"""|<[a-z!/?](?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
    + r"|<[a-z!/?][^>]*>"
)

# White space that is trimmed from the ends of a piece: controls and Unicode spaces.
EDGE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
              "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Named references that are decoded, with their characters.
NAMED_ENTITIES = {
    "lt": "<",
    "gt": ">",
    "amp": "&",
    "quot": '"',
    "nbsp": " ",
    "copy": "©",
    "middot": "·",
}


def _code_point_char(n: Column) -> Column:
    """The character of a Unicode code point; U+FFFD for invalid ones."""
    valid = (n > 0) & (n <= 0x10FFFF) & ~n.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(F.lit("�"))


def _decode_after_ampersand(part: Column) -> Column:
    """Decode the reference that starts ``part`` (the text after an '&')."""
    named = F.regexp_extract(part, r"^(lt|gt|amp|quot|nbsp|copy|middot);", 1)
    decimal = F.regexp_extract(part, r"^#([0-9]{1,8});?", 1)
    hexadecimal = F.regexp_extract(part, r"^#[xX]([0-9a-fA-F]{1,8});?", 1)
    named_char = None
    for name, char in NAMED_ENTITIES.items():
        cond = named == F.lit(name)
        named_char = (F.when(cond, F.lit(char)) if named_char is None
                      else named_char.when(cond, F.lit(char)))
    return (
        F.when(named != "", F.concat(named_char, F.substring(part, F.length(named) + 2, 1 << 30)))
        .when(part.startswith("amp"), F.concat(F.lit("&"), F.substring(part, 4, 1 << 30)))
        .when(decimal != "", F.concat(
            _code_point_char(decimal.cast("long")),
            F.regexp_replace(part, r"^#[0-9]{1,8};?", "")))
        .when(hexadecimal != "", F.concat(
            _code_point_char(F.conv(hexadecimal, 16, 10).cast("long")),
            F.regexp_replace(part, r"^#[xX][0-9a-fA-F]{1,8};?", "")))
        .otherwise(F.concat(F.lit("&"), part))
    )


def decode_entities(text: Column) -> Column:
    """Decode character references once, in a single left-to-right pass.

    The text is split at every '&'; each part after the first starts with
    what followed that ampersand, so a decoded '&' is never read again.
    """
    parts = F.split(text, "&", -1)
    return F.array_join(
        F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(_decode_after_ampersand(p))),
        "",
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _mark_openings(body: Column, opens: str, ends: str) -> Column:
    """Mark each opening of one kind that one of its ends follows."""
    return _with(body, lambda b: _with(F.regexp_extract(b, f"(?is)^(.*){ends}", 1), lambda head: F.concat(
        F.regexp_replace(head, f"(?i)<(?={opens})", f"<{MARK}"), F.substring(b, F.length(head) + 1, F.length(b)))))


def html_to_text(body: Column | str) -> Column:
    """Visible text of an HTML body; null gives ''."""
    body = F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit(""))
    marked = body
    for opens, ends in REGIONS:
        marked = _mark_openings(marked, opens, ends)
    marked = F.when(body.rlike("<(?:!--|[sS][cCtT])"), marked).otherwise(body)

    def split_head(text: Column) -> Column:
        tail = F.substring_index(text, ">", -1)
        head = F.left(text, F.length(text) - F.length(tail))
        return _with(F.split(head, MARKUP, -1), lambda found: F.concat(
            F.slice(found, 1, F.size(found) - 1), F.array(F.concat(F.element_at(found, -1), tail))))

    pieces = _with(marked, lambda text: F.when(F.substring_index(text, ">", -1).contains("<"), split_head(text))
                   .otherwise(F.split(text, MARKUP, -1)))
    cleaned = F.transform(pieces, lambda p: F.btrim(decode_entities(p), F.lit(EDGE_SPACE)))
    return F.array_join(F.filter(cleaned, lambda p: p != ""), " ")
