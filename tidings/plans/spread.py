"""How posts spread: accounts whose posts are passed on, and posts that copy earlier ones.

``run_*`` functions take ``(spark, base_dir)`` and read the tables under ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import clean_text, letter_words
from tidings.operators import posts as po
from tidings.operators.influence import rank_accounts
from tidings.operators.similar_sets import earliest_similar
from tidings.plans.collection import captured
from tidings.session import stored
from tidings.sources.tables import read_table, spread


def account_influence(statuses: DataFrame) -> DataFrame:
    """``(account, retweets, influence)`` for every account that retweets another or is retweeted.

    A retweet counts once however often it was delivered. Names compare exactly;
    retweets of oneself and those with a name missing on either side are left out.
    """
    pairs = statuses.where("retweeted_status is not null").select(
        "status_id", F.col("user.screen_name").alias("sharer"), F.col("retweeted_status.screen_name").alias("author")
    )
    once = pairs.where("sharer <> author").distinct()
    return rank_accounts(once.groupBy("sharer", "author").agg(F.count("*").alias("n")))


def run_account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by how far their posts spread through retweets."""
    return account_influence(read_table(spark, base_dir, "statuses"))


def copied_posts(statuses: DataFrame, tracked: DataFrame, least: float = 0.8) -> DataFrame:
    """``(status_id, source_id, similarity)``: tracked original posts that nearly copy an earlier one, and the earliest such.

    Posts are compared by their distinct cleaned words, so case, links,
    mentions, digits, order and repeats don't matter; ``least`` is the share of
    their words that two posts must have in common. Posts with equal words are
    one set in that search. Posts without words take no part.
    """
    firsts = po.keep_first(captured(statuses, tracked), ["status_id"], ["received_at", "created_at", "text"])
    words = F.array_sort(F.array_distinct(letter_words(clean_text("text"))))
    posts = firsts.select(F.struct("created_at", "status_id").alias("id"), words.alias("words"))
    posts = stored(posts, "post-words").where("size(words) > 0")
    sets = stored(posts.groupBy("words").agg(F.min("id").alias("id")), "word-sets")
    similar = sets.join(earliest_similar(sets, least), "id", "left")
    # Copies of all words count as well: the first post of a set is a source of the others.
    own = F.struct(F.col("id").alias("source"), F.lit(1.0).alias("similarity"))
    source = F.when(F.col("source") < F.col("id"), F.struct("source", "similarity")).otherwise(own)
    found = posts.join(similar.select("words", source.alias("from")), "words").where(F.col("from.source") < F.col("id"))
    return found.select("id.status_id", F.col("from.source.status_id").alias("source_id"), "from.similarity")


def run_copied_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked posts that share at least four fifths of their words with an earlier one."""
    return copied_posts(spread(read_table(spark, base_dir, "statuses")), read_table(spark, base_dir, "tracked_keywords"))
