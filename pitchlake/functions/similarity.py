"""Token-set ratio of two names, as a Spark column expression.

Both names are lower-cased and split on white space (accents are kept).  With
I the sorted shared distinct tokens and A, B each side's other sorted distinct
tokens, all space-joined, the score is 0 when a side has no token, 100 when I
is non-empty and A or B is empty, else the greatest of r(I, I+A), r(I, I+B)
and r(I+A, I+B), with r(x, y) = 200 * LCS(x, y) / (len x + len y).

Because I is a shared prefix, LCS(I+A, I+B) = len(I) + 1 + LCS(A, B) when I is
non-empty, so only one character LCS (of A and B) is computed, by a dynamic
programme over nested ``aggregate`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = r"(?U)[\s\x1c-\x1f]+"


def name_tokens(name: Column) -> Column:
    """Sorted distinct lower-case tokens of a name."""
    return F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(name), _SPLIT), "")))


def _chars(x: Column) -> Column:
    return F.array_remove(F.split(x, ""), "")


def _lcs_dp(x: Column, y: Column) -> Column:
    """Longest common subsequence by the row-by-row dynamic programme (any length)."""
    xs, ys = _chars(x), _chars(y)
    n = F.size(ys)

    def step(prev: Column, cx: Column) -> Column:
        def cell(cur: Column, j: Column) -> Column:
            diag = F.element_at(prev, j)
            up = F.element_at(prev, j + 1)
            left = F.element_at(cur, -1)
            value = F.when(cx == F.element_at(ys, j), diag + 1).otherwise(F.greatest(up, left))
            return F.concat(cur, F.array(value))

        return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.array(F.lit(0)), cell)

    start = F.array_repeat(F.lit(0), n + 1)
    return F.when(n == 0, F.lit(0)).otherwise(F.element_at(F.aggregate(xs, start, step), -1))


MAX_BITS = 62


def _lcs_bits(x: Column, y: Column) -> Column:
    """Bit-parallel LCS (one long per row of the table) for ``len(y) <= 62``.

    Per character c of x: U = V & M[c]; V = (V + U) | (V - U), masked to
    len(y) bits, where M[c] marks the positions of c in y.  The LCS is the
    number of cleared bits.  U is a subset of V, so V + U < 2**63 and V - U >= 0."""
    xs, ys = _chars(x), _chars(y)
    n = F.size(ys)
    zero = F.lit(0).cast("bigint")

    def bit(j: Column) -> Column:
        return F.pow(F.lit(2.0), j).cast("bigint")

    full = bit(n) - F.lit(1).cast("bigint")

    def mask_of(c: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), n - 1),
            zero,
            lambda acc, j: acc.bitwiseOR(F.when(F.element_at(ys, j + 1) == c, bit(j)).otherwise(zero)),
        )

    def step(v: Column, m: Column) -> Column:
        u = v.bitwiseAND(m)
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    final = F.aggregate(F.transform(xs, mask_of), full, step)
    return F.when(n == 0, F.lit(0)).otherwise(n - F.bit_count(final))


def lcs_length(x: Column, y: Column) -> Column:
    """Length of the longest common character subsequence of two strings."""
    x_short = F.length(x) <= F.length(y)
    short = F.when(x_short, x).otherwise(y)
    long = F.when(x_short, y).otherwise(x)
    return F.when(F.length(short) <= MAX_BITS, _lcs_bits(long, short)).otherwise(_lcs_dp(long, short))


def token_set_ratio_from_tokens(ta: Column, tb: Column) -> Column:
    inter = F.array_join(F.array_sort(F.array_intersect(ta, tb)), " ")
    only_a = F.array_join(F.array_sort(F.array_except(ta, tb)), " ")
    only_b = F.array_join(F.array_sort(F.array_except(tb, ta)), " ")
    li, la, lb = F.length(inter), F.length(only_a), F.length(only_b)
    has_i = li > 0
    sep = F.when(has_i, F.lit(1)).otherwise(F.lit(0))
    len_ia = li + sep + la
    len_ib = li + sep + lb
    lcs_ab = lcs_length(only_a, only_b)
    r_full = F.lit(200.0) * (lcs_ab + F.when(has_i, li + 1).otherwise(F.lit(0))) / (len_ia + len_ib)
    r_a = F.lit(200.0) * li / (li + len_ia)
    r_b = F.lit(200.0) * li / (li + len_ib)
    return (
        F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0))
        .when(has_i & ((la == 0) | (lb == 0)), F.lit(100.0))
        .when(has_i, F.greatest(r_full, r_a, r_b))
        .otherwise(r_full)
    )


def token_set_ratio(a: Column, b: Column) -> Column:
    return token_set_ratio_from_tokens(name_tokens(a), name_tokens(b))


def tagged_trigrams(text: Column) -> Column:
    """Padded trigrams of a string, each tagged with its occurrence number, so that
    set intersection counts the multiset of shared trigrams."""
    padded = F.concat(F.lit("  "), text, F.lit("  "))
    grams = F.transform(F.sequence(F.lit(1), F.length(text) + 2), lambda i: F.substring(padded, i, 3))
    return F.transform(
        grams,
        lambda g, i: F.concat(g, F.lit("#"), F.size(F.filter(F.slice(grams, 1, i), lambda h: h == g)).cast("string")),
    )


def trigram_bound(la: Column, lb: Column, threshold: float) -> Column:
    """Least number of shared padded trigrams of two strings whose ratio
    200 * LCS / (la + lb) reaches ``threshold`` (q-gram lemma with q = 3 and
    at most floor((la + lb) * (1 - threshold / 100)) insertions and deletions)."""
    # the product may fall just short of a whole number that it should be
    d = F.floor((la + lb) * F.lit(100.0 - threshold) / 100.0 + F.lit(1e-9))
    return F.greatest(la, lb) + F.lit(2) - F.lit(3) * d
