"""Rider registry operations: cleaning and imputation, and referral chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridescope.functions.graph import pointer_chains
from ridescope.functions.quantiles import exact_quantiles
from ridescope.session import cut_lineage


def clean_and_impute(riders: DataFrame) -> DataFrame:
    """Riders (one per user_id) with impossible values nulled, then gaps filled by median or mode.

    Invalid: age outside [16, 100] or NaN; churn_prob outside [0, 1] or NaN; avg_rating_given
    outside [1, 5] or NaN. Numeric gaps take the column median (mean of the two middle values for
    an even count); city and loyalty_status take the most frequent value, ties to the smallest
    text. ``was_imputed`` counts the values replaced in the row. The medians and modes are scalar
    subqueries: one aggregate each, computed once.
    """
    def valid(c, lo, hi):
        x = F.col(c)
        return F.when(~F.isnan(x) & (x >= lo) & (x <= hi), x)
    cleaned = riders.select("user_id", "signup_date", "loyalty_status", "city",
                            valid("age", 16, 100).alias("age"), valid("avg_rating_given", 1, 5).alias("avg_rating_given"),
                            valid("churn_prob", 0, 1).alias("churn_prob"), "referred_by")

    numbers = cleaned.unpivot([], ["age", "avg_rating_given", "churn_prob"], "column_name", "value").where("value is not null")
    medians = cut_lineage(exact_quantiles(numbers, ["column_name"], [0.5]))

    def median(c):
        return medians.where(F.col("column_name") == c).select(F.col("quantiles")[0]).scalar()

    def mode(c):
        w = Window.orderBy(F.desc("n"), F.asc(c))
        top = (cleaned.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_r", F.row_number().over(w)).where("_r = 1").select(c))
        return top.scalar()

    fills = {"age": median("age"), "avg_rating_given": median("avg_rating_given"),
             "churn_prob": median("churn_prob"), "city": mode("city"), "loyalty_status": mode("loyalty_status")}
    imputed = sum((F.col(c).isNull() & fill.isNotNull()).cast("int") for c, fill in fills.items())
    return cleaned.select("user_id", "signup_date",
                          F.coalesce("loyalty_status", fills["loyalty_status"]).alias("loyalty_status"),
                          F.coalesce("city", fills["city"]).alias("city"),
                          F.coalesce("age", fills["age"]).alias("age"),
                          F.coalesce("avg_rating_given", fills["avg_rating_given"]).alias("avg_rating_given"),
                          F.coalesce("churn_prob", fills["churn_prob"]).alias("churn_prob"),
                          "referred_by", imputed.cast("int").alias("was_imputed"))


def _referrers(riders: DataFrame) -> DataFrame:
    """(node, to): each rider and its referrer, null unless that is another known rider."""
    known = riders.select(F.col("user_id").alias("to"))
    named = riders.where("referred_by is not null and referred_by <> user_id").select(F.col("user_id").alias("node"), F.col("referred_by").alias("to")).join(known, "to", "left_semi")
    return riders.select(F.col("user_id").alias("node")).join(named, "node", "left")


def referral_depth(riders: DataFrame) -> DataFrame:
    """Root, depth, direct referrals and downline of each rider (one row per user_id).

    Edge: rider -> referred_by when that is a known rider other than itself. The downline counts all riders that
    reach this one by following edges. Riders on or leading into a cycle have no root and no depth.
    """
    edges = cut_lineage(_referrers(riders))
    direct = edges.where("to is not null").groupBy(F.col("to").alias("node")).agg(F.count(F.lit(1)).alias("direct"))
    return (pointer_chains(edges).join(direct, "node", "left")
            .select(F.col("node").alias("user_id"), F.col("end").alias("root_id"), F.col("steps").cast("int").alias("depth"),
                    F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct_referrals"), F.col("behind").alias("downline")))


def current_referrers(riders: DataFrame, changes: DataFrame) -> DataFrame:
    """The riders (user_id, referred_by) with their latest change of referrer applied; a change to null withdraws it."""
    latest = changes.groupBy("user_id").agg(F.max(F.struct("changed_at", "change_id", "referred_by")).alias("change"))
    return (riders.select("user_id", F.col("referred_by").alias("_first")).join(latest, "user_id", "left")
            .select("user_id", F.when(F.col("change").isNull(), F.col("_first")).otherwise(F.col("change.referred_by")).alias("referred_by")))


def referral_components(riders: DataFrame) -> DataFrame:
    """Each rider's referral network, whether it sits on the network's cycle, and its whole downline.

    A network is all riders linked by referrals in either direction. As each rider has one referrer at most, a
    network holds one cycle at most. ``component_id`` is the smallest user_id of the network.
    """
    chains = cut_lineage(pointer_chains(_referrers(riders)))
    networks = chains.groupBy("network").agg(F.min("node").alias("component_id"), F.count(F.lit(1)).alias("component_riders"),
                                             F.count_if("on_cycle").alias("cycle_riders"))
    return (chains.join(networks, "network")
            .select(F.col("node").alias("user_id"), "component_id", "component_riders", "cycle_riders",
                    F.col("on_cycle").cast("int").alias("on_cycle"), F.col("behind").alias("downline")))
