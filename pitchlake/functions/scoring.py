"""Scoring expressions: weighted event sums and Python-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight names of a rule set, in order of summation.
WEIGHTS = (
    "goal",
    "assist",
    "assist_soft",
    "assist_classic",
    "assist_gold",
    "yellow_card",
    "red_card",
    "own_goal",
    "pen_scored",
    "pen_missed",
    "pen_saved",
    "goal_conceded",
    "clean_sheet",
)

# The fixed standard weights used to cross-check the source's own score.
STANDARD_WEIGHTS = {
    "goal": 3.0,
    "assist": 1.0,
    "assist_soft": 0.5,
    "assist_classic": 1.0,
    "assist_gold": 1.5,
    "yellow_card": -0.5,
    "red_card": -1.0,
    "own_goal": -2.0,
    "pen_scored": 3.0,
    "pen_missed": -3.0,
    "pen_saved": 3.0,
    "goal_conceded": -1.0,
    "clean_sheet": 1.0,
}


def round3(x: Column) -> Column:
    """Round to 3 decimals, half to even on the exact binary value (as Python's round).

    Away from the middle between two thousandths, the nearest whole number of them is exact
    and a division gives the same double.  Close to it, and for very large numbers,
    ``format_number`` rounds on the exact value for magnitudes of 0.001 and
    more, at many times the cost.  Below that the only candidates are 0 and 0.001; the double nearest
    to 0.0005 lies above the true midpoint, so comparing with it is exact."""
    formatted = F.regexp_replace(F.format_number(x, 3), ",", "").cast("double")
    tiny = F.signum(x) * F.when(F.abs(x) >= 0.0005, F.lit(0.001)).otherwise(F.lit(0.0))
    thousandths = x * 1000.0
    clear = (F.abs(x) < 1e6) & (F.abs(F.abs(thousandths - F.rint(thousandths)) - 0.5) > 1e-4)
    return F.when(clear, F.rint(thousandths) / 1000.0).when(F.abs(x) < 0.001, tiny).otherwise(formatted)


def season_event_sum(w: dict[str, float | Column], tiered_assists: bool = False) -> Column:
    """Weighted sum of season-fact event counts; NULL counts add nothing.

    Weights are numbers, or columns of the same row."""

    def term(col: str, weight: str) -> Column:
        return F.coalesce(F.col(col).cast("double") * F.lit(w[weight]).cast("double"), F.lit(0.0))

    if tiered_assists:
        tiers = ["assists_soft", "assists_classic", "assists_gold"]
        any_tier = F.col(tiers[0]).isNotNull() | F.col(tiers[1]).isNotNull() | F.col(tiers[2]).isNotNull()
        assist_term = F.when(
            any_tier,
            term("assists_soft", "assist_soft") + term("assists_classic", "assist_classic") + term("assists_gold", "assist_gold"),
        ).otherwise(term("assists", "assist"))
    else:
        assist_term = term("assists", "assist")
    return (
        term("goals", "goal")
        + assist_term
        + term("yellow_cards", "yellow_card")
        + term("red_cards", "red_card")
        + term("own_goals", "own_goal")
        + term("pens_scored", "pen_scored")
        + term("pens_missed", "pen_missed")
        + term("pens_saved", "pen_saved")
        + term("goals_conceded", "goal_conceded")
        + term("clean_sheets", "clean_sheet")
    )


def season_score(w: dict[str, float], tiered_assists: bool = False) -> Column:
    """mean_rating + event sum / rated_apps (or the mean rating alone), rounded to 3 places."""
    s = season_event_sum(w, tiered_assists)
    raw = F.when(F.col("rated_apps") > 0, F.col("mean_rating") + s / F.col("rated_apps")).otherwise(F.col("mean_rating"))
    return round3(raw)


def matchday_points(w: dict[str, float | Column]) -> Column:
    """Rating plus bonuses of one rated matchday row, rounded; NULL when unrated."""

    def count(col: str, weight: str) -> Column:
        return F.coalesce(F.col(col).cast("double") * F.lit(w[weight]).cast("double"), F.lit(0.0))

    def flag(col: str, weight: str) -> Column:
        return F.when(F.col(col), F.lit(w[weight]).cast("double")).otherwise(F.lit(0.0))

    total = (
        F.col("rating")
        + count("goals", "goal")
        + count("assists", "assist")
        + count("own_goals", "own_goal")
        + count("pens_scored", "pen_scored")
        + count("pens_missed", "pen_missed")
        + count("pens_saved", "pen_saved")
        + count("goals_conceded", "goal_conceded")
        + flag("booked", "yellow_card")
        + flag("sent_off", "red_card")
        + flag("clean_sheet", "clean_sheet")
    )
    return round3(total)
