"""The shape of state series and distributions: years in which trends change, and classes that follow gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions import class_label
from areapanel.operators.breaks import natural_breaks, trend_pieces


def rate_joinpoints(rates: DataFrame) -> DataFrame:
    """Straight pieces of each area's rate over the years, with the change per year.

    A year's rate is the mean of its rows that have one; areas without any are left out.
    """
    yearly = rates.where("rate_percent is not null").groupBy("area", "period").agg(F.avg("rate_percent").alias("rate"))
    series = yearly.groupBy("area").agg(F.array_sort(F.collect_list(F.struct("period", "rate"))).alias("years"))

    def pieces(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(area, *piece) for area, years, values in zip(part["area"], part["years"], part["values"])
                    for piece in trend_pieces(years.tolist(), values.tolist())]
            yield pd.DataFrame(rows, columns=["area", "period_from", "period_to", "slope"])

    series = series.select("area", F.col("years.period").alias("years"), F.col("years.rate").alias("values"))
    return series.mapInPandas(pieces, "area string, period_from int, period_to int, slope double")


def natural_classes(level_rows: DataFrame, classes: int = 3) -> DataFrame:
    """State levels with classes cut at gaps between values instead of at equal counts.

    The states of a year are few, so a task cuts all values of a measure in a year.
    """
    measures = ["covariate_percent", "rate_percent"]
    long = level_rows.unpivot(["period"], measures, "measure", "value").where("value is not null")
    counts = long.groupBy("period", "measure", "value").agg(F.count("*").alias("n"))

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value")
        return pd.DataFrame([(*key, natural_breaks(np.array(rows["value"]), np.array(rows["n"]), classes))], columns=["period", "measure", "cuts"])

    cuts = counts.groupBy("period", "measure").applyInPandas(cut, "period int, measure string, cuts array<double>")
    cuts = cuts.groupBy(F.col("period").alias("_period")).pivot("measure", measures).agg(F.first("cuts"))
    cuts = cuts.select("_period", *(F.col(m).alias(f"_{m}") for m in measures))

    def place(measure: str):
        return F.when(F.col(measure).isNotNull(), 1 + F.size(F.filter(f"_{measure}", lambda c: c < F.col(measure))))

    return level_rows.join(cuts, F.col("period").eqNullSafe(F.col("_period")), "left").select(
        "area", "area_code", "period", "rate_percent", "covariate_percent", class_label(*map(place, measures)).alias("bimode")
    )
