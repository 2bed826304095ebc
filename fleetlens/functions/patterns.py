"""Field patterns, multi-selections and free-text terms as Spark predicates.

* ``match(col, "abc*")`` - ``*`` matches any run of characters, every other
  character (``%`` and ``_`` included) matches itself, case is ignored, and a
  lone ``*`` means "not null".  Compiled to ``ILIKE`` so it stays in codegen.
* ``any_of(col, patterns)`` - OR of :func:`match`.
* ``keywords(col, terms)`` - every word or phrase must occur, case ignored,
  not inside a longer run of letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ANY = "*"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_pattern(pattern: str, wildcard: bool = True) -> str:
    """Translate a ``*`` wildcard pattern into a LIKE pattern with ``\\`` escapes.

    With ``wildcard=False`` the text is matched literally, ``*`` included.
    """
    out = []
    for ch in pattern:
        if ch == "*" and wildcard:
            out.append("%")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def match(col: Column | str, pattern: str | None) -> Column:
    """Case-insensitive wildcard match; ``None`` or ``*`` means "not null"."""
    c = _as_col(col)
    if pattern is None or pattern == ANY:
        return c.isNotNull()
    return c.ilike(like_pattern(pattern))


def any_of(col: Column | str, patterns: Iterable[str] | None) -> Column:
    """OR of :func:`match` over a multi-selection; ``None`` means "not null"."""
    c = _as_col(col)
    if patterns is None:
        return c.isNotNull()
    pats = list(patterns)
    if not pats:
        return F.lit(False)
    cond = match(c, pats[0])
    for p in pats[1:]:
        cond = cond | match(c, p)
    return cond


def exact_any(col: Column | str, values: Iterable[str] | None) -> Column:
    """Exact membership; ``None`` means no restriction."""
    c = _as_col(col)
    if values is None:
        return F.lit(True)
    return c.isin(list(values))


# ASCII punctuation that must be escaped to be literal in a regular expression.
_REGEX_PUNCT = set("\\^$.|?*+()[]{}-/#&~!\"%',:;<=>@`")

# A term must not touch a letter or digit on either side.
_EDGE_BEFORE = r"(^|[^\p{L}\p{N}])"
_EDGE_AFTER = r"($|[^\p{L}\p{N}])"


def escape_regex(text: str) -> str:
    """Escape regex metacharacters so ``text`` matches literally (Java and RE2)."""
    return "".join("\\" + ch if ch in _REGEX_PUNCT else ch for ch in text)


def term_regex(term: str) -> str:
    """Case-insensitive regex for one free-text term with word-like edges."""
    return "(?iu)" + _EDGE_BEFORE + escape_regex(term) + _EDGE_AFTER


def keywords(col: Column | str, terms: Iterable[str] | str | None) -> Column:
    """All ``terms`` occur in ``col``; no terms means "always true"."""
    c = _as_col(col)
    if terms is None:
        return F.lit(True)
    if isinstance(terms, str):
        terms = [terms]
    cond = F.lit(True)
    for t in terms:
        if t is None or t == "":
            continue
        cond = cond & c.rlike(term_regex(t))
    return cond


def contains_ci(col: Column | str, text: str) -> Column:
    """Plain case-insensitive substring test."""
    return _as_col(col).ilike("%" + like_pattern(text, wildcard=False) + "%")
