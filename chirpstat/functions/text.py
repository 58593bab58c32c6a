"""Column expressions for the text rules of the analyses.

Four token rules look alike but differ on ordinary input, so each has its own
expression and none shares a tokeniser with another:

* hashtag tokens: the raw text split on the space character, nothing changed;
* mention tokens: ``#``, ``'``, ``,`` and ``.`` deleted, split on spaces,
  accents folded, lower-cased; an entity matches by substring;
* subscription pieces: folded, lower-cased, split on every run of characters
  that are not letters, digits or ``_``; a keyword matches a whole piece;
* flag pieces: folded, ``#`` deleted, split on spaces; a keyword matches a
  whole piece exactly, case included.

Everything is a built-in Spark expression, so it runs in the JVM, in batch and
in streaming alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin accented letters and the plain letters they fold to, position by
# position; capitals follow the same order.
ACCENTED_LOWER = "áàâäãåéèêëíìîïóòôöõúùûüñçý"
PLAIN_LOWER = "aaaaaaeeeeiiiiooooouuuuncy"
ACCENTED_UPPER = "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇÝ"
PLAIN_UPPER = "AAAAAAEEEEIIIIOOOOOUUUUNCY"

# Characters that mention matching deletes before splitting.
MENTION_DELETED = "#',."

# Any Unicode combining mark (categories Mn, Mc and Me).
COMBINING_MARKS = r"\p{M}"

# Runs of characters that separate subscription pieces.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str, also_delete: str = "") -> Column:
    """Fold Latin accents: drop combining marks, map accented letters to plain.

    Case is kept, other characters (``ß``, non-Latin letters) pass unchanged,
    and no space is ever added or removed. ``also_delete`` names characters
    to delete in the same pass as the marks (deletions of different
    characters commute, so this equals deleting them before or after folding).
    """
    deleted = COMBINING_MARKS
    if also_delete:
        deleted = "[" + "".join("\\" + ch for ch in also_delete) + COMBINING_MARKS + "]"
    no_marks = F.regexp_replace(_col(c), deleted, "")
    return F.translate(no_marks, ACCENTED_LOWER + ACCENTED_UPPER, PLAIN_LOWER + PLAIN_UPPER)


def space_tokens(text: Column | str) -> Column:
    """Split on the space character only; empty tokens are kept."""
    return F.split(_col(text), " ", -1)


def hashtags_of(text: Column | str) -> Column:
    """Array of the raw tokens that start with ``#``, in text order."""
    return F.filter(space_tokens(text), lambda t: t.startswith("#"))


def mention_tokens(text: Column | str) -> Column:
    """Normalised tokens for mention matching.

    Deleting punctuation, then split, fold and lower-case per token. Folding and
    lower-casing never create or remove a space, so both run once on the whole
    text before the split, which gives the same tokens; the punctuation goes in
    the same regex pass that drops combining marks.
    """
    return F.split(F.lower(fold(text, also_delete=MENTION_DELETED)), " ", -1)


def subscription_pieces(text: Column | str) -> Column:
    """Pieces for the keyword subscription rule (case and accents ignored)."""
    return F.split(F.lower(fold(_col(text))), NON_WORD_RUN, -1)


def flag_pieces(text: Column | str) -> Column:
    """Pieces for the exact keyword flag (case kept, ``#`` deleted)."""
    return F.split(fold(text, also_delete="#"), " ", -1)


def normalized_keywords(keywords: Iterable[str]) -> Column:
    """Keyword literals folded and lower-cased with the same expressions."""
    return F.transform(F.array(*[F.lit(k) for k in keywords]), lambda k: F.lower(fold(k)))


def normalize_keywords(spark, keywords: Sequence[str]) -> list[str]:
    """The keywords folded and lower-cased once, by Spark, with the text rule's expressions.

    Spark does not constant-fold a lambda over literals, so using
    ``normalized_keywords`` inside a row expression would fold every keyword
    again on every row; this runs it once on a one-row frame instead.
    """
    if not keywords:
        return []
    return list(spark.range(1).select(normalized_keywords(keywords).alias("k")).first()["k"])


def matches_any_keyword(text: Column | str, keywords: Sequence[str], normalized: Sequence[str] | None = None) -> Column:
    """Subscription rule: some piece equals a folded, lower-cased keyword.

    ``normalized`` is the keyword list already folded and lower-cased (see
    ``normalize_keywords``); without it the keywords are normalised per row.
    """
    if not keywords:
        return F.lit(False)
    targets = (F.array(*[F.lit(k) for k in normalized]) if normalized is not None
               else normalized_keywords(keywords))
    hit = F.arrays_overlap(subscription_pieces(text), targets)
    return F.coalesce(hit, F.lit(False))


def exact_keyword_flag(text: Column | str, keywords: Sequence[str]) -> Column:
    """Producer's flag: some flag piece equals a keyword exactly; never null."""
    if not keywords:
        return F.lit(False)
    hit = F.arrays_overlap(flag_pieces(text), F.array(*[F.lit(k) for k in keywords]))
    return F.coalesce(hit, F.lit(False))


def token_matches(token: Column, aliases: Sequence[str]) -> Column:
    """True when any alias is a substring of the normalised token."""
    cond = None
    for alias in aliases:
        term = token.contains(alias)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def count_matching(tokens: Column, aliases: Sequence[str]) -> Column:
    """Number of tokens of an array that match an alias group (once each)."""
    return F.size(F.filter(tokens, lambda t: token_matches(t, aliases)))
