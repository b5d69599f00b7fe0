"""County names of the death extracts that the unemployment table doesn't know."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.operators.edits import join_near_texts


def repair_names(extract_rows: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Counties of the same state that an unmatched name may stand for: those one or two typing errors away.

    A candidate is ``taken`` if deaths are reported under its own name, too. It is
    ``proposed`` if it is free, none of the free candidates is closer to the name, and no other
    unmatched name of the state is closer to it. Ties are all proposed.
    """
    key = ["area", "state_abbr"]
    names = extract_rows.select(*key).where("area is not null and state_abbr is not null").distinct()
    counties = unemployment.select(F.col("county").alias("area"), "state_abbr").where("area is not null").distinct()
    unmatched = names.join(counties, key, "left_anti")
    possible = counties.join(unmatched.select("state_abbr").distinct(), "state_abbr", "left_semi").withColumnRenamed("area", "candidate")
    near = join_near_texts(unmatched, possible, "area", "candidate", "state_abbr")
    known = names.select(F.col("area").alias("candidate"), "state_abbr", F.lit(True).alias("taken"))
    found = near.join(known, ["candidate", "state_abbr"], "left").withColumn("taken", F.coalesce("taken", F.lit(False)))
    for_name = F.min(F.when(~F.col("taken"), F.col("edits"))).over(Window.partitionBy("state_abbr", "area"))
    for_candidate = F.min("edits").over(Window.partitionBy("state_abbr", "candidate"))
    proposed = ~F.col("taken") & (F.col("edits") == for_name) & (F.col("edits") == for_candidate)
    return found.select("area", "state_abbr", "candidate", "edits", "taken", F.coalesce(proposed, F.lit(False)).alias("proposed"))
