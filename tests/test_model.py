"""Next-day direction model: held-out accuracy on a series whose direction is learnable."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.plans import model


def test_direction_model_beats_baseline_on_learnable_series(spark):
    # A made-up series: a close near the day's high is followed by a rise, near the low by a fall.
    rnd = random.Random(3)
    rows = []
    for sym in ["AAA", "BBB", "CCC"]:
        close = 100.0
        for i in range(400):
            lo, hi = close * 0.98, close * 1.02
            pos = rnd.random()
            c = lo + pos * (hi - lo)
            rows.append((sym, dt.date(2020, 1, 1) + dt.timedelta(days=i), hi, lo, c,
                         float(rnd.randint(1000, 9000)), rnd.uniform(-2, 2)))
            close = c * (1.01 if pos > 0.5 else 0.99)
    series = spark.createDataFrame(rows, "symbol string, date date, high double, low double, close double, "
                                         "volume double, percent_change double")
    labelled = model.labelled_rows(series)
    fitted, train, test = model.fit_direction_model(labelled)
    assert train.agg(F.max("date")).first()[0] < test.agg(F.min("date")).first()[0]
    scored = fitted.transform(test)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = test.select(F.avg("label")).first()[0]
    assert acc > max(majority, 1 - majority) + 0.15
