"""Similar recalls without their full list of pairs.

Two campaigns are similar if they share make and model, or the component, and
their model years are near. How many campaigns share a key in a year tells how
many similar ones each has: those of its make and model, and those of its component,
less those of both. Pairs are formed only for campaigns that are asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VEHICLE, COMPONENT = ["make", "model"], ["component"]


class SimilarRecalls:
    """Over valid campaigns (campaign_no, make, model, year, component), one row each; those without a year have none."""

    def __init__(self, valid: DataFrame, tolerance: int = 1) -> None:
        self.rows = valid.select("campaign_no", *VEHICLE, "year", *COMPONENT).filter("year IS NOT NULL")
        self.tolerance = tolerance

    def _near(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        near = F.sequence(F.col("year") - self.tolerance, F.col("year") + self.tolerance)
        return rows.dropna(subset=keys).select("campaign_no", *keys, F.explode(near).alias("year"))

    def reach(self, among: DataFrame | None = None) -> DataFrame:
        """(campaign_no, similar, least, greatest) for each campaign with any similar one in ``among`` (campaign_no), by default all.

        The campaign itself is counted where it is in ``among``.
        """
        held = self.rows if among is None else self.rows.join(among, "campaign_no", "left_semi")
        parts = []
        for keys, sign in ((VEHICLE, 1), (COMPONENT, 1), (VEHICLE + COMPONENT, -1)):
            per_year = held.dropna(subset=keys).groupBy(*keys, "year").agg(F.count(F.lit(1)).alias("n"), F.min("campaign_no").alias("least"),
                                                                          F.max("campaign_no").alias("greatest"))
            parts.append(self._near(self.rows, keys).join(per_year, [*keys, "year"]).select("campaign_no", (sign * F.col("n")).alias("n"), "least", "greatest"))
        return reduce(DataFrame.union, parts).groupBy("campaign_no").agg(F.sum("n").alias("similar"), F.min("least").alias("least"),
                                                                        F.max("greatest").alias("greatest"))

    def degrees(self) -> DataFrame:
        """(campaign_no, degree) of all campaigns with similar ones."""
        return self.reach().select("campaign_no", (F.col("similar") - 1).alias("degree")).filter("degree > 0")

    def pairs_of(self, campaigns: DataFrame) -> DataFrame:
        """(a, b, reason) for each pair with an end in ``campaigns`` (campaign_no), a < b."""
        asked, parts = self.rows.join(campaigns, "campaign_no", "left_semi"), []
        for keys, reason in ((VEHICLE, "make_model"), (COMPONENT, "component")):
            other = self.rows.dropna(subset=keys).select(F.col("campaign_no").alias("other"), *keys, "year")
            met = self._near(asked, keys).join(other, [*keys, "year"]).filter("campaign_no <> other")
            parts.append(met.select(F.least("campaign_no", "other").alias("a"), F.greatest("campaign_no", "other").alias("b"), F.lit(reason).alias("reason")))
        # make_model comes after component in the alphabet, and first in rank.
        return parts[0].union(parts[1]).groupBy("a", "b").agg(F.max("reason").alias("reason"))

    def neighbours(self, campaign: str) -> DataFrame:
        """(campaign_no) of all campaigns similar to one."""
        one = self.rows.filter(F.col("campaign_no") == campaign).select("campaign_no")
        return self.pairs_of(one).select(F.when(F.col("a") == campaign, F.col("b")).otherwise(F.col("a")).alias("campaign_no"))

    def first_pairs_touching(self, campaigns: DataFrame, limit: int) -> DataFrame:
        """(a, b, n_edges): of the pairs with an end in ``campaigns``, the first ``limit`` in order, and the number of all."""
        chosen = self.rows.join(campaigns, "campaign_no", "left_semi").select("campaign_no")
        to_all, to_chosen = self.reach(), self.reach(chosen)
        # Pairs within the set are found from both ends.
        ends = to_all.join(chosen, "campaign_no", "left_semi").agg(F.sum(F.col("similar") - 1).alias("ends"))
        within = to_chosen.join(chosen, "campaign_no", "left_semi").agg((F.sum(F.col("similar") - 1) / 2).cast("long").alias("within"))
        total = ends.crossJoin(F.broadcast(within)).select(F.coalesce(F.col("ends") - F.col("within"), F.lit(0)).alias("n_edges"))
        starts = (to_all.join(chosen, "campaign_no", "left_semi").union(to_chosen).filter("greatest > campaign_no")
                  .select("campaign_no").distinct().orderBy("campaign_no").limit(limit))
        mark = lambda end: chosen.select(F.col("campaign_no").alias(end), F.lit(True).alias(f"{end}_chosen"))
        pairs = self.pairs_of(starts).join(starts.withColumnRenamed("campaign_no", "a"), "a", "left_semi")
        pairs = pairs.join(mark("a"), "a", "left").join(mark("b"), "b", "left").filter("a_chosen OR b_chosen")
        return pairs.select("a", "b").orderBy("a", "b").limit(limit).crossJoin(F.broadcast(total))
