"""Census text exports turned into one numeric demographic profile per neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.text import lenient_number

PROFILE_COLUMNS = (
    "neighborhood", "total_pop", "white_pct", "black_pct", "hispanic_pct", "asian_pct", "minority_pct",
    "median_income", "low_income_pct", "poverty_rate",
)


def census_profiles(census: DataFrame, zones: DataFrame) -> DataFrame:
    """Demographic shares per neighbourhood of ``zones`` that has a matching census area.

    Areas match zones by name after trimming, ignoring case; the zone's spelling is
    kept. Counts lose thousands commas, income its ``$``, poverty its ``%``; ``-`` and
    ``N/A`` are null. Race shares are fractions of the population; minority is one
    minus the white share; low income sums the three household bands under $35k.
    """
    n = {c: lenient_number(c) for c in (
        "total_population", "white_alone", "black_alone", "hispanic_any_race", "asian_alone", "households",
        "hh_income_under_15k", "hh_income_15k_25k", "hh_income_25k_35k", "median_household_income",
        "poverty_rate",
    )}
    areas = census.select(F.lower(F.trim("area")).alias("_key"), *[v.alias(k) for k, v in n.items()])
    names = zones.select(F.trim("neighborhood").alias("neighborhood")).distinct().withColumn(
        "_key", F.lower("neighborhood")
    )
    joined = names.join(areas, "_key", "inner")
    pop = F.col("total_population")
    white = F.try_divide(F.col("white_alone"), pop)
    low = F.try_divide(F.col("hh_income_under_15k") + F.col("hh_income_15k_25k") + F.col("hh_income_25k_35k"),
                       F.col("households"))
    return joined.select(
        "neighborhood",
        pop.cast("bigint").alias("total_pop"),
        white.alias("white_pct"),
        F.try_divide(F.col("black_alone"), pop).alias("black_pct"),
        F.try_divide(F.col("hispanic_any_race"), pop).alias("hispanic_pct"),
        F.try_divide(F.col("asian_alone"), pop).alias("asian_pct"),
        (1.0 - white).alias("minority_pct"),
        F.col("median_household_income").alias("median_income"),
        low.alias("low_income_pct"),
        (F.col("poverty_rate") / 100.0).alias("poverty_rate"),
    )
