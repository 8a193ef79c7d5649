"""Next-day close direction learned from the cleaned price features.

Each row of the daily close series (one trusted row per symbol and date) is
labelled 1 when the symbol's next trading row closes higher, else 0; its
five features are high, low, close, volume and percent change, plus the
day's range and close position as ratios so that price levels do not
dominate.  A logistic regression is fitted on the earlier dates and scored
on the later ones (a time split, so no future row leaks into training).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import sinks
from quarry.plans import history

FEATURES = ["high", "low", "close", "volume", "percent_change"]


def labelled_rows(series: DataFrame) -> DataFrame:
    """Series rows with the next row's direction as ``label``; the last row of each symbol is dropped."""
    nxt = F.lead("close").over(Window.partitionBy("symbol").orderBy("date"))
    rows = series.withColumn("_next", nxt).filter(F.col("_next").isNotNull())
    return rows.withColumns({
        "label": (F.col("_next") > F.col("close")).cast("double"),
        "range_ratio": F.when(F.col("close") != 0, (F.col("high") - F.col("low")) / F.col("close")),
        "close_pos": F.when(F.col("high") != F.col("low"),
                            (F.col("close") - F.col("low")) / (F.col("high") - F.col("low"))),
        "log_volume": F.log1p(F.greatest(F.col("volume"), F.lit(0.0))),
    }).drop("_next").na.fill(0.0, subset=["range_ratio", "close_pos"])


def fit_direction_model(rows: DataFrame, split_quantile: float = 0.8):
    """Fit on dates up to the ``split_quantile`` date; return (model, train, test)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cut = rows.agg(F.percentile_approx("date", split_quantile).alias("d")).first()["d"]
    train = rows.filter(F.col("date") <= F.lit(cut))
    test = rows.filter(F.col("date") > F.lit(cut))
    cols = FEATURES[:-2] + ["log_volume", "percent_change", "range_ratio", "close_pos"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="skip"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])
    return pipe.fit(train), train, test


def close_direction_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of next-day direction: symbol, date, label, prediction, p_up."""
    rows = sinks.materialize(labelled_rows(history.daily_series(spark, base)), "direction_rows")
    model, _, test = fit_direction_model(rows)
    scored = model.transform(test)
    from pyspark.ml.functions import vector_to_array
    return scored.select("symbol", "date", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("p_up"))
