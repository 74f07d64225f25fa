"""Many line-ups worked out at once, as columns of player rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LINEUP = ("league", "season", "matchday", "manager")
PLAYER_DAY = ("season", "source_id", "matchday")


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """(number of each row's value, the values); NULL is a value too."""
    found = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    return found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary


def alike(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """A number for each row, the same where rows agree in all ``columns``."""
    groups = np.zeros(len(rows), np.int64)
    for name in columns:
        codes, values = _codes(rows[name])
        groups = pd.factorize(groups * max(1, len(values)) + codes)[0]
    return groups


def _places(groups: np.ndarray) -> np.ndarray:
    """Each row's place within its group, from 1, in the given order."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    places = np.empty(len(groups), np.int64)
    places[order] = np.arange(len(groups)) - np.repeat(first, np.diff(np.r_[first, len(groups)])) + 1
    return places


def _numbers(column: pa.ChunkedArray, missing: int) -> np.ndarray:
    return pc.fill_null(pc.cast(column, pa.int64()), missing).to_numpy()


class CountedLineups:
    """The players of each line-up's latest submission, with what the feed says of them that matchday.

    ``rows`` are player rows with the keys of their line-up, ``seasons`` one row per player and season
    with a list for each value.  Players lie by line-up: starters by source id, then the bench in its order."""

    def __init__(self, rows: pa.Table, seasons: pa.Table):
        line, sent = alike(rows, LINEUP), _numbers(rows["submitted_at"], 0)
        latest = np.full(line.max(initial=-1) + 1, np.iinfo(np.int64).min)
        np.maximum.at(latest, line, sent)
        counted = np.flatnonzero(sent == latest[line])
        rows, line = rows.take(counted), line[counted]
        role, roles = _codes(rows["role"])
        names = roles.to_pylist()
        by_name = np.argsort(sorted(range(len(names)), key=lambda i: (names[i] is not None, names[i] or "")))
        lowest = np.iinfo(np.int64).min
        source, bench = _numbers(rows["source_id"], lowest), _numbers(rows["bench_order"], lowest)
        order = np.lexsort((_numbers(rows["is_captain"], -1), by_name[role] if names else role, source, bench, line))
        self.rows, self.line, self.source = rows.take(order), line[order], source[order]
        self.role = role[order]
        self.starts = self.rows["bench_order"].is_null().to_numpy()
        self.n = len(latest)
        self._join(seasons)

    def _join(self, seasons: pa.Table) -> None:
        self._seasons = seasons
        matchdays = seasons["matchday"].combine_chunks()
        player = pa.array(np.repeat(np.arange(len(seasons)), pc.list_value_length(matchdays).to_numpy(zero_copy_only=False)))
        known = pa.table({"season": seasons["season"].take(player), "source_id": seasons["source_id"].take(player), "matchday": matchdays.flatten()})
        both = alike(pa.concat_tables([self.rows.select(PLAYER_DAY), known], promote_options="permissive"), PLAYER_DAY)
        at = np.full(both.max(initial=-1) + 1, -1)
        at[both[len(self.rows) :]] = np.arange(len(known))
        found = at[both[: len(self.rows)]]
        self.delivered, self._found = found >= 0, pa.array(found, mask=found < 0)
        self._values = {}

    def value(self, name: str) -> pa.Array:
        """``name`` of each player's matchday, NULL when absent from the feed."""
        if name not in self._values:
            self._values[name] = self._seasons[name].combine_chunks().flatten().take(self._found)
        return self._values[name]

    def is_role(self, role: str) -> np.ndarray:
        return pc.fill_null(pc.equal(self.rows["role"], role), False).to_numpy()

    def count(self, which: np.ndarray) -> np.ndarray:
        """How many players of each line-up are among ``which``."""
        return np.bincount(self.line[which], minlength=self.n)

    def total(self, which: np.ndarray, name: str) -> np.ndarray:
        """Sum of ``name`` over each line-up's players among ``which``."""
        values = pc.fill_null(self.value(name), 0.0).to_numpy(zero_copy_only=False)
        return np.bincount(self.line[which], weights=values[which], minlength=self.n).astype(np.float64)  # whole numbers if there are none

    def fielded(self, max_changes: int) -> np.ndarray:
        """Which players take the field after substitutions.

        Per role, unrated starters (taken in source_id order) are replaced by that role's
        rated bench players in bench order; across roles the incoming players are taken in
        bench order, at most ``max_changes``.  Fielded are rated starters, incoming bench
        players and unreplaced starters."""
        rated = self.value("rating").is_valid().to_numpy(zero_copy_only=False)
        group = pd.factorize(self.line * (self.role.max(initial=0) + 1) + self.role)[0]
        groups = group.max(initial=-1) + 1
        missing, bench = np.flatnonzero(self.starts & ~rated), np.flatnonzero(~self.starts & rated)
        wanted = np.bincount(group[missing], minlength=groups)
        fitting = bench[_places(group[bench]) <= wanted[group[bench]]]
        came_in = fitting[_places(self.line[fitting]) <= max_changes]
        replaced = np.bincount(group[came_in], minlength=groups)
        takes_field = self.starts & rated
        takes_field[came_in] = True
        takes_field[missing[_places(group[missing]) > replaced[group[missing]]]] = True
        return takes_field

    def best_mean(self, which: np.ndarray, n: int) -> pa.Array:
        """Mean of each line-up's ``n`` best ratings among ``which``; NULL with fewer players."""
        rows = np.flatnonzero(which)
        rating = self.value("rating").to_numpy(zero_copy_only=False)
        rows = rows[np.lexsort((-rating[rows], self.line[rows]))]
        rows = rows[_places(self.line[rows]) <= n]
        best = np.bincount(self.line[rows], weights=rating[rows], minlength=self.n) / n
        return pa.array(best, mask=self.count(which) < n)

    def captain_rating(self) -> pa.Array:
        """Rating of each line-up's captain, the one with the least source id if it names several."""
        rows = np.flatnonzero(pc.fill_null(self.rows["is_captain"], False).to_numpy())
        rows = rows[np.lexsort((self.source[rows], self.line[rows]))]
        rows = rows[_places(self.line[rows]) == 1]
        captain = np.full(self.n, -1)
        captain[self.line[rows]] = rows
        return self.value("rating").take(pa.array(captain, mask=captain < 0))

    def keys(self, *columns: str) -> dict[str, pa.ChunkedArray]:
        """``columns`` of each line-up."""
        first = np.searchsorted(self.line, np.arange(self.n))
        return {c: self.rows[c].take(pa.array(first)) for c in columns}


def summaries(lineups: CountedLineups, points: Sequence[str], max_changes: int) -> pa.Table:
    """One row per line-up with what bonuses, modifiers and totals need of its fielded players."""
    fielded = lineups.fielded(max_changes)
    rated = lineups.value("rating").is_valid().to_numpy(zero_copy_only=False)
    played = fielded & rated
    carded = pc.fill_null(lineups.value("carded"), False).to_numpy(zero_copy_only=False)
    defenders, midfielders = played & lineups.is_role("D"), played & lineups.is_role("C")
    return pa.table({
        **lineups.keys(*LINEUP),
        "fielded": lineups.count(fielded),
        "came_in": lineups.count(fielded & ~lineups.starts),
        "unreplaced": lineups.count(fielded & ~rated),
        "played": lineups.count(played),
        "cards": lineups.count(played & carded),
        "defenders": lineups.count(defenders),
        "best4": lineups.best_mean(defenders, 4),
        "midfielders": lineups.count(midfielders),
        "mid_total": lineups.total(midfielders, "rating"),
        "captain": lineups.captain_rating(),
        **{name: lineups.total(fielded, name) for name in points},
    })


def fielded_rows(lineups: CountedLineups, max_changes: int) -> pa.Table:
    """The fielded players of every line-up, with ``came_in`` and their rating."""
    rows = lineups.rows.select([*LINEUP, "source_id", "role"])
    rows = rows.append_column("came_in", pa.array(~lineups.starts)).append_column("rating", lineups.value("rating"))
    return rows.filter(pa.array(lineups.fielded(max_changes)))


def live_summaries(lineups: CountedLineups, max_changes: int) -> pa.Table:
    """One row per line-up: its ``total`` so far, starters ``waiting`` for the feed, and when it was last heard of."""
    unheard = np.flatnonzero(lineups.starts & ~lineups.delivered & lineups.rows["source_id"].is_valid().to_numpy())
    again = np.r_[False, (np.diff(lineups.source[unheard]) == 0) & (np.diff(lineups.line[unheard]) == 0)][: len(unheard)]
    heard = lineups.keys("submitted_at")["submitted_at"]
    updated = _numbers(heard, 0).copy()
    np.maximum.at(updated, lineups.line, _numbers(lineups.value("published_at"), np.iinfo(np.int64).min))
    return pa.table({
        **lineups.keys(*LINEUP),
        "total": lineups.total(lineups.fielded(max_changes), "points"),
        "waiting": np.bincount(lineups.line[unheard[~again]], minlength=lineups.n),
        "updated_at": pa.array(updated).cast(pa.timestamp("us", heard.type.tz and "UTC")),
    })
