"""HTML to plain text, as a native column expression and for one string.

Markup tags (``<`` followed by a letter, ``/``, ``!`` or ``?``, through the
next ``>``) are dropped; comments and script or style elements are dropped
with their content; the remaining text pieces are joined without a separator;
character references are decoded exactly once, so ``&amp;lt;`` becomes
``&lt;``.  A ``<`` that starts no tag, as in ``a < b``, stays.  NULL gives
the empty string.
"""

from __future__ import annotations

import re
from functools import reduce
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# All alternatives follow one "<", so that the other characters are passed over at once.
_MARKUP = r"(?is)<(?:script\b.*?</script\s*>|style\b.*?</style\s*>|!--.*?-->|[a-z/!?][^>]*>)"

# A character reference, a run of text without '&', or a lone '&'.
_PIECES = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{0,31});|[^&]+|&"

# Every named character reference of HTML, short names first: the common ones are found soonest.
NAMED_ENTITIES = {name[:-1]: html5[name] for name in sorted(html5, key=len) if name.endswith(";")}


# Characters 128 to 159 of Windows-1252; the five that it leaves open stay as they are.
WINDOWS_1252 = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xA0))

# The references that make up nearly all of a forum's text, looked up first.
COMMON_ENTITIES = ["amp", "lt", "gt", "quot", "nbsp"]


def _named_map() -> Column:
    body = ", ".join(f"'{name}', {_sql_text(text)}" for name, text in NAMED_ENTITIES.items())
    return F.expr(f"map({body})")


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _codepoint_text(cp: Column) -> Column:
    """The character of a numeric reference; 128 to 159 mean those of Windows-1252, where it has any."""
    valid = cp.between(1, 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    as_text = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return (F.when(cp.between(0x80, 0x9F), F.substring(F.lit(WINDOWS_1252), (cp - 0x7F).cast("int"), F.lit(1)))
            .when(valid, as_text).otherwise(F.lit("\ufffd")))


def _decode_piece(p: Column) -> Column:
    name = F.regexp_extract(p, r"^&([^;]*);$", 1)
    is_ref = p.startswith("&") & p.endswith(";") & (F.length(p) > 2)
    dec = F.regexp_extract(name, r"^#0*([0-9]+)$", 1)
    hexa = F.regexp_extract(name, r"^#[xX]0*([0-9a-fA-F]+)$", 1)
    named = reduce(lambda c, n: c.when(name == n, NAMED_ENTITIES[n]), COMMON_ENTITIES[1:], F.when(name == COMMON_ENTITIES[0], NAMED_ENTITIES[COMMON_ENTITIES[0]]))
    named = named.otherwise(F.element_at(_named_map(), name))
    return (F.when(~is_ref, p)
            .when(dec != "", _codepoint_text(F.when(F.length(dec) <= 7, dec).otherwise("0").cast("bigint")))
            .when(hexa != "", _codepoint_text(F.conv(F.when(F.length(hexa) <= 6, hexa).otherwise("0"), 16, 10).cast("bigint")))
            .otherwise(F.coalesce(named, p)))


def decode_entities(text: Column) -> Column:
    """Decode character references once, in a single left-to-right pass."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(text, "&") == 0, text).otherwise(decoded)


def strip_html(html: Column | str) -> Column:
    """Plain text of an HTML fragment; NULL gives ''."""
    c = F.col(html) if isinstance(html, str) else html
    no_markup = F.regexp_replace(F.coalesce(c, F.lit("")), _MARKUP, "")
    return decode_entities(no_markup)


# The same markup for Python, where a letter of any alphabet also continues a word.
_TAGS = re.compile(_MARKUP.replace(r"\b", r"(?u:\b)"), re.ASCII)
_REFERENCE = re.compile(r"&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|([A-Za-z][A-Za-z0-9]{0,31}));")


def _referenced(found: re.Match[str]) -> str:
    dec, hexa, name = found.groups()
    if name:
        return NAMED_ENTITIES.get(name, found[0])
    digits, base, most = (dec, 10, 7) if dec else (hexa, 16, 6)
    digits = digits.lstrip("0")
    cp = int(digits, base) if 0 < len(digits) <= most else 0
    if 0x80 <= cp <= 0x9F:
        return WINDOWS_1252[cp - 0x80]
    return chr(cp) if 1 <= cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF else "\ufffd"


def plain_text(html: str | None) -> str:
    """What ``strip_html`` gives for one string, for functions that handle texts in Python anyway."""
    text = _TAGS.sub("", html or "")
    return _REFERENCE.sub(_referenced, text) if "&" in text else text
