"""Expected plays of every song in the coming week."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar.session import materialize, new_work_dir

MEAN_WEEKS = 4
TRAINING_WEEKS = 4
_LOG = logging.getLogger(__name__)


class WeeklyPlays:
    """Plays of every song in the weeks before the newest date, which may be incomplete.

    Week 0 is the last whole one.  The forecast of a week lies between the plays of the week
    before and the mean of the four weeks before; how close to which is chosen for the least
    squared error over earlier weeks.
    """

    def __init__(self, plays: DataFrame):
        plays = plays.where("song_id is not null and start_time is not null").select("song_id", F.expr("unix_date(to_date(start_time))").alias("day"))
        first, last = plays.agg(F.min("day"), F.max("day")).first()
        self.weeks = -(-(last - first) // 7) if last is not None else 0
        recent = range(MEAN_WEEKS + TRAINING_WEEKS + 1)
        week = F.floor((F.lit(last) - 1 - F.col("day")) / 7)
        counts = plays.where(F.col("day") < F.lit(last)).groupBy("song_id").agg(
            F.max(week).alias("oldest"), *(F.count_if(week == w).alias(f"w{w}") for w in recent))
        self.songs = materialize(counts, new_work_dir(plays.sparkSession, "weekly-plays"))

    def _mean(self, before: int) -> Column:
        """Mean plays a week of the weeks before week ``before - 1``, as far as there are any."""
        weeks = range(before, max(before + 1, min(before + MEAN_WEEKS, self.weeks)))
        return reduce(Column.__add__, (F.col(f"w{w}") for w in weeks)) / len(weeks)

    def _expected(self, before: int) -> Column:
        """The forecast from week ``before`` and earlier ones alone."""
        trained = range(before + 1, min(before + 1 + TRAINING_WEEKS, self.weeks))
        products = [((F.col(f"w{w - 1}") - self._mean(w)) * (F.col(f"w{w}") - self._mean(w)), (F.col(f"w{w}") - self._mean(w)) ** 2) for w in trained]
        share = 0.0
        if products:
            gained, most = self.songs.agg(*(F.sum(reduce(Column.__add__, column)) for column in zip(*products, strict=True))).first()
            share = min(1.0, max(0.0, gained / most)) if most else 0.0
        return share * F.col(f"w{before}") + (1 - share) * self._mean(before)

    def forecast(self) -> DataFrame:
        """``song_id`` and ``expected_plays`` in the seven days from the newest date on."""
        return self.songs.select("song_id", self._expected(0).cast("double").alias("expected_plays"))

    def withheld_errors(self) -> tuple[float, float] | None:
        """Summed squared errors for the last whole week, as if it were still to come: of this
        forecast, and of repeating the week before.  None without two weeks."""
        if self.weeks < 2:
            return None
        error = lambda expected: F.sum((F.col("w0") - expected) ** 2)
        return tuple(self.songs.where("oldest > 0").agg(error(self._expected(1)), error(F.col("w1"))).first())


def song_demand_forecast(plays: DataFrame) -> DataFrame:
    """Expected plays of every song in the coming week; logs how well the last one was met."""
    weekly = WeeklyPlays(plays)
    if errors := weekly.withheld_errors():
        _LOG.info("squared error for the last week: %.1f; of repeating the week before: %.1f", *errors)
    return weekly.forecast()
