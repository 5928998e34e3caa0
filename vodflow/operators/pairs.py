"""Co-viewing: title pairs watched by the same households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Households with more distinct titles than this are treated as shared or demo units.
MAX_TITLES_PER_HOUSEHOLD = 200


def co_viewing_pairs(views: DataFrame, top: int = 100,
                     max_titles: int = MAX_TITLES_PER_HOUSEHOLD) -> DataFrame:
    """The ``top`` title pairs by number of households that watched both.

    ``views`` holds (household, title). Households above ``max_titles`` distinct titles
    are left out, which also bounds the pairs any one household contributes to
    max_titles * (max_titles - 1) / 2. Pairs are formed by a self-join on household of
    the distinct (household, title) rows; the pair counts aggregate map-side.
    """
    hv = views.where(F.col("household").isNotNull() & F.col("title").isNotNull()).distinct()
    sizes = hv.groupBy("household").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_titles)
    kept = hv.join(sizes.select("household"), "household", "left_semi")
    a = kept.select("household", F.col("title").alias("title_a"))
    b = kept.select("household", F.col("title").alias("title_b"))
    pairs = (a.join(b, "household").where(F.col("title_a") < F.col("title_b"))
             .groupBy("title_a", "title_b").agg(F.count(F.lit(1)).alias("households")))
    # A sorted limit keeps the top rows per task before merging them, so ranking never
    # moves all pairs into one partition; only the final ``top`` rows are numbered.
    best = pairs.orderBy(F.col("households").desc(), "title_a", "title_b").limit(top)
    w = Window.orderBy(F.col("households").desc(), "title_a", "title_b")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "title_a", "title_b", "households")
