"""Column expressions used by the league and player operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coach score of a game by its margin m (own minus opponent score):
# a win by up to 10 gives 10, by up to 20 gives 20, by more gives 25;
# a tie or a loss by up to 10 gives -5, by up to 20 gives -10, by more -20.
WIN_BANDS = ((10, 10), (20, 20), (None, 25))
LOSS_BANDS = ((-10, -5), (-20, -10), (None, -20))


def margin_points(margin: Column, win_bands=WIN_BANDS, loss_bands=LOSS_BANDS) -> Column:
    """Coach score of a margin; ties count as losses."""
    expr = None
    for bound, points in win_bands:
        cond = margin > 0 if bound is None else (margin > 0) & (margin <= bound)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    for bound, points in loss_bands:
        cond = margin <= 0 if bound is None else (margin <= 0) & (margin >= bound)
        expr = expr.when(cond, F.lit(points))
    return expr


def margin_points_value(m: int, win_bands=WIN_BANDS, loss_bands=LOSS_BANDS) -> int:
    """The coach score of one margin, by the same bands, for per-game Python code."""
    bands = win_bands if m > 0 else loss_bands
    for bound, points in bands:
        if bound is None or (m <= bound if m > 0 else m >= bound):
            return points
    raise ValueError(m)


def rate(numerator: Column, denominator: Column) -> Column:
    """100 * a / b to two decimals with halves rounded to even; null when b is 0.

    ``rint`` of the scaled value rounds halves to even, as NumPy does, where
    Spark's ``round`` would round them up (1/32 gives 3.12, not 3.13).
    """
    return F.rint(F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100 * 100) / 100


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is null or 0 (never infinity)."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def zsum(*cols: Column) -> Column:
    """Sum of columns with nulls counted as 0."""
    out = F.lit(0.0)
    for c in cols:
        out = out + F.coalesce(c.cast("double"), F.lit(0.0))
    return out


def game_date(utc: Column) -> Column:
    """UTC calendar date of a ``YYYY-MM-DDTHH:MM:SSZ`` string."""
    return F.to_date(F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))


def box_score_columns(pfx: str = "") -> dict[str, Column]:
    """Misses, valuation halves, valuation and offensive and defensive totals.

    Null terms count as 0, so a row whose terms are all null gets 0.
    ``defensive_stats`` counts both ``reb`` and ``dreb``, as the league's
    published formula does.
    """

    def c(name: str) -> Column:
        return F.col(pfx + name)

    fgl = zsum(c("fga")) - zsum(c("fgm"))
    tpl = zsum(c("tpa")) - zsum(c("tpm"))
    ftl = zsum(c("fta")) - zsum(c("ftm"))
    plus = zsum(c("pts"), c("reb"), c("ast"), c("stl"), c("blk"), c("fouls_received"))
    minus = zsum(c("tov"), c("blka"), c("pf")) + fgl + tpl + ftl
    return {
        "fgl": fgl,
        "tpl": tpl,
        "ftl": ftl,
        "offensive_stats": zsum(c("pts"), c("ast"), c("oreb")),
        "defensive_stats": zsum(c("reb"), c("stl"), c("blk"), c("blka"), c("dreb"), c("fouls_received")),
        "valuation_plus": plus,
        "valuation_minus": minus,
        "valuation": plus - minus,
    }


def suffixed(names: Sequence[str], suffix: str) -> list[str]:
    return [f"{n}{suffix}" for n in names]
