"""Player name keys and stable player ids.

The match key folds accents (canonical decomposition, combining marks
dropped), case and token order.  Spark has no Unicode normalisation function,
so the decomposition is applied with ``translate`` using a table that is built
here from :mod:`unicodedata` for every character whose canonical decomposition
reduces to one base letter (or to nothing), followed by removal of any
remaining non-spacing marks.  The few letters with several base characters,
such as Hangul syllables, are taken apart one by one.  Characters without a decomposition (ø, đ, ı)
are left alone.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions.cells import strip_space


@functools.lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``; trailing ``from`` characters are deleted."""
    mapped_from, mapped_to, dropped = [], [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1:
            mapped_from.append(ch)
            mapped_to.append(base)
        elif not base:
            dropped.append(ch)
    return "".join(mapped_from) + "".join(dropped), "".join(mapped_to)


@functools.lru_cache(maxsize=1)
def wide_letters() -> dict[str, str]:
    """Characters outside Hangul that decompose to several base characters, with those."""
    found = {}
    for ch in map(chr, (*range(0xAC00), *range(0xE000, 0x110000))):
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if decomposed != ch and len(base) > 1:
            found[ch] = base
    return found


def _decomposed_letter(ch: Column) -> Column:
    """A Hangul syllable as its two or three letters, which follow from its place in the
    alphabet; another wide letter as its parts; any other character as it is."""
    n = F.ascii(ch) - 0xAC00

    def letter(first: int, index: Column, count: int) -> Column:
        return F.substring(F.lit("".join(chr(first + i) for i in range(count))), F.floor(index).cast("int") + 1, F.lit(1))

    last = F.when(n % 28 > 0, letter(0x11A8, n % 28 - 1, 27)).otherwise("")
    syllable = F.concat(letter(0x1100, n / 588, 19), letter(0x1161, n % 588 / 28, 21), last)
    parts = F.create_map(*(F.lit(v) for pair in wide_letters().items() for v in pair))
    return F.when(n.between(0, 11171), syllable).otherwise(F.coalesce(parts[ch], ch))


def fold_accents(name: Column) -> Column:
    src, dst = accent_fold_table()
    folded = F.regexp_replace(F.translate(name, src, dst), r"\p{Mn}+", "")
    wide = folded.rlike("[\uac00-\ud7a3" + "".join(wide_letters()) + "]")
    return F.when(wide, F.array_join(F.transform(F.split(folded, ""), _decomposed_letter), "")).otherwise(folded)


def name_key(name: Column) -> Column:
    """Accent-, case- and token-order-free key: 'Marsàn Élio' -> 'elio marsan'."""
    tokens = F.split(F.lower(fold_accents(name)), r"(?U)[\s\x1c-\x1f]+")
    tokens = F.array_sort(F.array_remove(tokens, ""))
    return F.array_join(tokens, " ")


def name_lower(name: Column) -> Column:
    """The name trimmed and lower-cased only (the stored form)."""
    return F.lower(strip_space(name))


def player_uid(name: Column, birth_date: Column | None = None) -> Column:
    """First 16 hex digits of SHA-1 over the name key, plus '|<ISO date>' when known."""
    key = name_key(name)
    if birth_date is not None:
        key = F.when(birth_date.isNull(), key).otherwise(F.concat_ws("|", key, F.date_format(birth_date, "yyyy-MM-dd")))
    return F.substring(F.sha1(F.encode(key, "UTF-8")), 1, 16)
