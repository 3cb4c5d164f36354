"""Train/holdout split used to evaluate all forecasts: the dataset's last week is held out from training."""

from datetime import datetime, time

from pyspark.sql import DataFrame

from tripmetrics.functions.times import DAY, EPOCH
from tripmetrics.sources import datasets


def get_training_bounds(trips: DataFrame) -> tuple[datetime, datetime]:
    """Return the start (midnight) of the first trip date and of the holdout week, which ends on the last trip date."""
    first_day, last_day = (
        datetime.combine(timestamp, time.min)
        for timestamp in datasets.get_time_bounds(trips) or (EPOCH, EPOCH)
    )
    return first_day, last_day - 6 * DAY
