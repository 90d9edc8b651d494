"""Spark-native analytics for sports competitions followed week by week.

From game reports and weekly player box scores the package computes running
standings, point-in-time matchup features, peer ranks and lagged, rolling and
expanding form measures; trains and evaluates walk-forward score forecasts; and
picks the best squad within a budget, for every competition season at once.
Every job is a lazy DataFrame plan keyed by ``season_id``.
"""

__all__ = ["session"]
