"""Influence of accounts in a graph of who passes on whose posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import stored


def rank_accounts(shares: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``(account, retweets, influence)`` from ``shares`` (sharer, author, n), one row per pair.

    An account's influence is what its sharers pass on of theirs, each dividing
    it among the authors it shares by ``n``, and an equal part of the rest: of
    what damping takes away and of what accounts that share nobody hold. It adds
    up to 1. Each value is within ``tolerance`` of the exact one, relatively.

    The equal part is the same for all accounts, so it is left open while
    influence flows along the shares and set at the end by the total. Each round
    adds what flowed one step further. What flows is multiplied each round by a
    factor that lies, for every account, between the smallest and the largest
    factor seen so far in that round; so all that is still to come lies between
    two geometric series, and the rounds end once these are close.
    """
    shares = stored(shares, "shares")
    totals = shares.groupBy("sharer").agg(F.sum("n").alias("total"))
    edges = shares.join(totals, "sharer").select("sharer", "author", "n", (F.col("n") / F.col("total")).alias("part"))
    edges = stored(edges, "share-parts")
    received = edges.select(F.col("author").alias("account"), F.col("n").alias("retweets"))
    sharers = edges.select(F.col("sharer").alias("account"), F.lit(0).cast("bigint").alias("retweets"))
    accounts = received.union(sharers).groupBy("account").agg(F.sum("retweets").alias("retweets"))
    state = stored(accounts.withColumns({"influence": F.lit(1.0), "flow": F.lit(1.0)}), "influence")
    while True:
        flows = edges.join(state.select(F.col("account").alias("sharer"), "flow"), "sharer")
        moved = flows.select(F.col("author").alias("account"), (damping * F.col("flow") * F.col("part")).alias("next"))
        both = state.withColumn("next", F.lit(0.0)).unionByName(moved, allowMissingColumns=True)
        state = both.groupBy("account").agg(*[F.sum(c).alias(c) for c in ("retweets", "influence", "flow", "next")])
        factor = F.when(F.col("flow") > 0, F.col("next") / F.col("flow"))
        state = state.withColumn("influence", F.col("influence") + F.col("next"))
        state, seen = stored(
            state,
            "influence",
            F.min(factor).alias("least"),
            F.max(factor).alias("most"),
            F.max(F.col("next") / F.col("influence")).alias("share"),
        )
        state = state.drop("flow").withColumnRenamed("next", "flow")
        if not seen["share"]:
            rest = 0.0
            break
        if seen["most"] < 1:
            low, high = (f / (1 - f) for f in (seen["least"], seen["most"]))
            rest = (low + high) / 2
            if seen["share"] * (high - low) / 2 < tolerance / 4:
                break
    total = state.select((F.col("influence") + rest * F.col("flow")).alias("influence"), "account", "retweets")
    whole = total.agg(F.sum("influence")).first()[0]
    return total.select("account", "retweets", (F.col("influence") / F.lit(whole)).alias("influence"))
