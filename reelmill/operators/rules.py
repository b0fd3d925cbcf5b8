"""Association rules: users who like one or two given movies also like another.

MLlib's FP-growth has no limit on itemset length, and a group of accounts that like the same fifty
movies produces 2^50 frequent itemsets. Pairs and triples are therefore counted level by level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.cleaning import RATING_KEY
from reelmill.operators.graph import symmetrise_edges
from reelmill.operators.joins import lookup_join, lookup_join_pair
from reelmill.operators.overlap import overlapping_items
from reelmill.workspace import materialize


def mine_association_rules(
    likes: DataFrame, min_support: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Return `if_movies` -> `then_movie` rules meeting min support and confidence, with lift."""
    distinct_likes = likes.select(*RATING_KEY).distinct()
    likes_with_id = materialize(
        distinct_likes.withColumn("like_id", F.monotonically_increasing_id()), "likes"
    )
    item_support = materialize(
        likes_with_id.groupBy("movie_id").count().toDF("item", "fans"), "fans"
    )
    pairs = materialize(
        _frequent_pairs(likes_with_id, item_support, min_support), "pairs"
    )
    triples = materialize(
        _frequent_triples(likes_with_id, pairs, min_support), "triples"
    )

    confidence = F.col("support") / F.col("premise_support")
    candidates = _rules_from_pairs(pairs, item_support).unionByName(
        _rules_from_triples(triples, pairs)
    )
    rules = materialize(candidates.filter(confidence >= min_confidence), "rules")
    user_count = likes_with_id.select(F.count_distinct("user_id")).scalar()
    return lookup_join(
        rules, item_support.toDF("then_movie", "fans"), "then_movie"
    ).select(
        "if_movies",
        "then_movie",
        "support",
        confidence.alias("confidence"),
        (confidence / (F.col("fans") / user_count)).alias("lift"),
    )


def _frequent_pairs(
    likes: DataFrame, item_support: DataFrame, min_support: int
) -> DataFrame:
    """Return the pairs that meet `min_support`, with the lower-support movie as the `anchor`."""
    pairs = overlapping_items(
        likes.select(*RATING_KEY).toDF("basket", "item"), min_support
    )
    a_is_rarer = F.col("fans_a") <= F.col("fans_b")
    return lookup_join_pair(pairs, item_support, "item").select(
        F.monotonically_increasing_id().alias("pair_id"),
        F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b")).alias("anchor"),
        F.when(a_is_rarer, F.col("item_b")).otherwise(F.col("item_a")).alias("other"),
        F.col("common").alias("support"),
    )


def _frequent_triples(
    likes: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return the triples that meet `min_support`, each as a sorted `movies` array.

    A frequent triple is two frequent pairs that share an anchor and co-occur for enough users.
    Anchoring on the least frequent movie generates each triple once and limits skew, since
    popular movies are rarely anchors.
    """
    user_pairs = lookup_join(
        likes.withColumnRenamed("movie_id", "anchor"), pairs, "anchor"
    ).join(
        likes.select(*RATING_KEY).toDF("user_id", "other"),
        ["user_id", "other"],
        "left_semi",
    )
    basket_items = materialize(
        user_pairs.select("like_id", "pair_id").toDF("basket", "item"), "held"
    )
    pair_movies = pairs.select(F.col("pair_id").alias("item"), "anchor", "other")
    return lookup_join_pair(
        overlapping_items(basket_items, min_support), pair_movies, "item"
    ).select(
        F.sort_array(F.array("anchor_a", "other_a", "other_b")).alias("movies"),
        F.col("common").alias("support"),
    )


def _rules_from_pairs(pairs: DataFrame, item_support: DataFrame) -> DataFrame:
    rules = symmetrise_edges(pairs, "anchor", "other")
    return lookup_join(
        rules, item_support.toDF("anchor", "premise_support"), "anchor"
    ).select(
        F.col("anchor").cast("string").alias("if_movies"),
        F.col("other").alias("then_movie"),
        "support",
        "premise_support",
    )


def _rules_from_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    def format_antecedent(movies: Column) -> Column:
        return F.concat_ws(",", F.sort_array(movies).cast("array<string>")).alias(
            "if_movies"
        )

    rules = triples.withColumn("then_movie", F.explode("movies")).select(
        format_antecedent(F.array_except("movies", F.array("then_movie"))),
        "then_movie",
        "support",
    )
    antecedents = pairs.select(
        format_antecedent(F.array("anchor", "other")),
        F.col("support").alias("premise_support"),
    )
    return lookup_join(rules, antecedents, "if_movies")
