"""Best candidates of a name by token-set ratio, without scoring most of them.

Letters that only one of two names has cannot be in a common subsequence.  Each name's letters
are marked in one machine word, so that the marks in which two names differ bound their score.
Candidates are scored from the greatest bound down, until no bound reaches the score asked for
or the k-th best one found.

The longest common subsequence is counted bit-parallel: one machine word per candidate
holds the row of the table, and a step takes the next character of every candidate.
Names that share a token are bounded by the same marks and by the length of what they share;
the few that remain are scored singly."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

WORD_BITS = 63
#: Letters, a name's second "a" being another one than its first, share so many marks.
MARKS = 64


def _lcs(a: str, b: str) -> int:
    """Longest common subsequence with one big integer, for strings of any length."""
    places: dict[str, int] = defaultdict(int)
    for i, ch in enumerate(a):
        places[ch] |= 1 << i
    full = (1 << len(a)) - 1
    row = full
    for ch in b:
        hit = row & places[ch]
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def token_set_ratio(a: list[str], b: list[str]) -> float:
    """The ratio of two sorted lists of distinct tokens."""
    if not a or not b:
        return 0.0
    shared, only_a, only_b = (" ".join(sorted(s)) for s in (set(a) & set(b), set(a) - set(b), set(b) - set(a)))
    if not shared:
        return 200.0 * _lcs(only_a, only_b) / (len(only_a) + len(only_b))
    if not only_a or not only_b:
        return 100.0
    with_a, with_b, both = len(shared) + 1 + len(only_a), len(shared) + 1 + len(only_b), len(shared)
    return max(200.0 * (both + 1 + _lcs(only_a, only_b)) / (with_a + with_b), 200.0 * both / (both + with_a), 200.0 * both / (both + with_b))


class NameBlock:
    """Candidate names, ready to be compared with many records."""

    def __init__(self, names: list[str], tokens: list[list[str]]):
        order = sorted(range(len(names)), key=lambda i: names[i])  # ties go to the first name
        self.names, self.tokens = [names[i] for i in order], [tokens[i] for i in order]
        self.texts = [" ".join(t) for t in self.tokens]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        with_token = defaultdict(list)
        for i, own in enumerate(self.tokens):
            for token in own:
                with_token[token].append(i)
        self.with_token = {token: np.array(rows) for token, rows in with_token.items()}
        codes = np.frombuffer("".join(self.texts).encode("utf-32-le", "surrogatepass"), "<u4")
        alphabet, numbers = np.unique(codes, return_inverse=True)
        self.number = {chr(code): i + 1 for i, code in enumerate(alphabet)}
        rows = np.repeat(np.arange(len(names)), self.lengths)
        places = np.arange(codes.size) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.letters = np.zeros((len(names), WORD_BITS), np.int32)  # 0 where a text has ended
        early = places < WORD_BITS
        self.letters[rows[early], places[early]] = numbers[early] + 1
        self._mark_letters(alphabet, numbers, rows)
        self.scored = 0

    def _mark_letters(self, alphabet: np.ndarray, numbers: np.ndarray, rows: np.ndarray) -> None:
        """Gives each letter, told apart by how often the name had it before, a mark; the most common ones share none."""
        order = np.argsort(rows * alphabet.size + numbers, kind="stable")
        rows, numbers = rows[order], numbers[order]
        new = np.append(True, (rows[1:] != rows[:-1]) | (numbers[1:] != numbers[:-1]))
        starts = np.flatnonzero(new)
        before = np.arange(rows.size) - np.repeat(starts, np.diff(np.append(starts, rows.size)))
        kinds, which, counts = np.unique(before * alphabet.size + numbers, return_inverse=True, return_counts=True)
        marks = np.zeros(kinds.size, np.uint64)
        marks[np.argsort(-counts, kind="stable")] = np.uint64(1) << (np.arange(kinds.size) % MARKS).astype(np.uint64)
        self.mark = {(chr(alphabet[kind % alphabet.size]), int(kind // alphabet.size)): int(mark) for kind, mark in zip(kinds, marks)}
        self.marks = np.zeros(len(self.names), np.uint64)
        np.bitwise_or.at(self.marks, rows, marks[which])

    def _marked(self, text: str) -> tuple[int, int]:
        """The marks of a text's letters, and how many of them no candidate has."""
        before, marks, missing = Counter(), 0, 0
        for ch in text:
            mark = self.mark.get((ch, before[ch]), 0)
            before[ch] += 1
            marks |= mark
            missing += not mark
        return marks, missing

    def _common(self, text: str, rows: np.ndarray) -> np.ndarray:
        """Length of the longest common subsequence with each of the candidates ``rows``."""
        if len(text) > WORD_BITS:
            return np.array([_lcs(text, self.texts[i]) for i in rows], np.int64)
        places = np.zeros(len(self.number) + 1, np.uint64)
        for i, ch in enumerate(text):
            if ch in self.number:
                places[self.number[ch]] |= np.uint64(1 << i)
        full = np.uint64((1 << len(text)) - 1)
        row = np.full(rows.size, full)
        for step in self.letters[rows, : min(WORD_BITS, self.lengths[rows].max(initial=0))].T:
            hit = row & places[step]
            row = ((row + hit) | (row - hit)) & full
        out = len(text) - np.bitwise_count(row).astype(np.int64)
        for i in np.flatnonzero(self.lengths[rows] > WORD_BITS):
            out[i] = _lcs(text, self.texts[rows[i]])
        return out

    def _bounds(self, tokens: list[str], text: str) -> tuple[np.ndarray, np.ndarray]:
        """No candidate scores more than its bound; also tells which ones share a token."""
        marks, missing = self._marked(text)
        sums = self.lengths + len(text)
        bounds = 100.0 * (sums - missing - np.bitwise_count(self.marks ^ np.uint64(marks))) / np.maximum(1, sums)
        shares = np.zeros(sums.size, bool)
        known = [t for t in tokens if t in self.with_token]
        if known:
            rows, at = np.unique(np.concatenate([self.with_token[t] for t in known]), return_inverse=True)
            lengths = np.repeat([len(t) + 1 for t in known], [self.with_token[t].size for t in known])
            n, both = np.bincount(at), np.bincount(at, lengths) - 1
            part = 200.0 * both / (both + np.minimum(len(text), self.lengths[rows]))
            whole = (n == len(tokens)) | (n == self.sizes[rows])
            bounds[rows] = np.maximum(bounds[rows], np.where(whole, 100.0, part))
            shares[rows] = True
        return bounds, shares

    def _scores(self, tokens: list[str], text: str, rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
        self.scored += rows.size
        singly = shares[rows]
        scores, others = np.zeros(rows.size), rows[~singly]
        if others.size:
            scores[~singly] = 200.0 * self._common(text, others) / np.maximum(1, len(text) + self.lengths[others])
        scores[singly] = [token_set_ratio(tokens, self.tokens[i]) for i in rows[singly]]
        return scores

    def reaching(self, tokens: list[str], threshold: float) -> list[tuple[str, float]]:
        """Every (name, score) with a score of ``threshold`` or more."""
        text = " ".join(tokens)
        bounds, shares = self._bounds(tokens, text)
        rows = np.flatnonzero(bounds >= threshold)
        return [(self.names[i], float(s)) for i, s in zip(rows, self._scores(tokens, text, rows, shares)) if s >= threshold]

    def best(self, tokens: list[str], k: int, at_once: int = 32) -> list[tuple[str, float]]:
        """The ``k`` best (name, score): greatest score first, then by name."""
        text = " ".join(tokens)
        bounds, shares = self._bounds(tokens, text)
        rows, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        while (open_ := np.flatnonzero(bounds >= least)).size:
            if open_.size > at_once:
                open_ = open_[np.argpartition(-bounds[open_], at_once)[:at_once]]
            rows, scores = np.append(rows, open_), np.append(scores, self._scores(tokens, text, open_, shares))
            bounds[open_] = -1.0
            if scores.size >= k:
                least = np.partition(scores, -k)[-k]
                rows, scores = rows[scores >= least], scores[scores >= least]
            at_once *= 8
        return [(self.names[rows[i]], float(scores[i])) for i in np.lexsort((rows, -scores))[:k]]
