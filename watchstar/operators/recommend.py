"""Personalised title rows and missing-rating prediction from viewing history.

Both are built from grouped counts and key joins only: no pairwise
co-occurrence within a user's history and no user-by-title cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstar.operators.ids import number_rows
from watchstar.operators.joins import BROADCAST_ROW_LIMIT, HotKeys, dimension_join, with_spread
from watchstar.operators.spread import dealt
from watchstar.operators.tables import dedupe_views
from watchstar.sources.storage import fixed
from watchstar.sources.star import Star


def title_recommendations(star: Star, per_user: int = 10) -> DataFrame:
    """user_id, rank, title_id, title, genre, score: each user's top unseen titles.

    score = (share of the user's views in the title's genre) * (the title's views),
    so a user is offered the most popular titles of the genres they watch, never
    a title they have already seen. Exact without scoring every title for every
    user: within a genre the order is the popularity order, so a user's best
    titles are among the first ``per_user`` unseen ones of each genre. These are known
    from the ranks of the titles they have seen, and only they are looked up in the ranked
    catalogue, on one key encoding (genre, rank): the first ranks of every genre,
    which most users ask for, by broadcast, the others by a join with the rest.
    """
    views = star.fact_view
    titles = star.dim_title.select("title_id", "title", "genre")

    # Genres get dense numbers (NULL is a genre too) so (genre, rank) fits one key.
    genre_ids = number_rows(titles.select("genre").distinct(), "genre_id", ["genre"])
    popularity = views.groupBy("title_id").agg(F.count(F.lit(1)).alias("popularity"))
    catalogue = titles.join(popularity, "title_id", "left").fillna(0, ["popularity"])
    ranked = number_rows(catalogue, "genre_rank", [F.desc("popularity"), F.asc("title_id")], group_by=["genre"])
    ids = genre_ids.select(F.col("genre").alias("_g"), "genre_id")
    ranked = fixed(ranked.join(ids, ranked["genre"].eqNullSafe(ids["_g"])).drop("_g"))

    seen = views.groupBy("user_id", "title_id").agg(F.count(F.lit(1)).alias("views"))
    seen = dimension_join(seen.join(star.dim_user.select("user_id"), "user_id"), ranked.select("title_id", "genre_id", "genre_rank"), "title_id")
    per_genre = dealt(seen, "user_id", bound=views).groupBy("user_id", "genre_id").agg(
        F.sum("views").alias("genre_views"), F.collect_set("genre_rank").alias("seen_ranks")
    )
    share = F.col("genre_views") / F.sum("genre_views").over(Window.partitionBy("user_id"))
    ranks = F.sequence(F.lit(1).cast("bigint"), (F.size("seen_ranks") + per_user).cast("bigint"))
    unseen = F.slice(F.array_except(ranks, "seen_ranks"), 1, per_user)
    affinity = fixed(per_genre.select("user_id", share.alias("share"), "genre_id", unseen.alias("unseen")))

    wanted = affinity.select("user_id", "share", "genre_id", F.explode("unseen").alias("genre_rank"))
    slot = (F.shiftleft(F.col("genre_id"), 32) + F.col("genre_rank")).alias("_slot")
    first = F.col("genre_rank") <= BROADCAST_ROW_LIMIT // max(1, genre_ids.count())
    asked, offered = ["user_id", "share", slot], [slot, "title_id", "title", "genre", "popularity"]
    often = wanted.where(first).select(*asked).join(F.broadcast(ranked.where(first).select(*offered)), "_slot")
    seldom = dimension_join(wanted.where(~first).select(*asked), ranked.where(~first).select(*offered), "_slot")
    scored = often.unionByName(seldom).withColumn("score", F.col("share") * F.col("popularity"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("title_id"))
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= per_user)
        .select("user_id", "rank", "title_id", "title", "genre", "score")
    )


def _shrunken_offsets(train: DataFrame, key: str, residual: F.Column, variance: float) -> DataFrame:
    """key, offset: each group's mean residual shrunk toward 0 by its evidence.

    offset = sum(residual) / (n + lam) with lam = noise variance / between-group
    variance, the between-group variance estimated by moments from the groups'
    mean residuals (empirical Bayes). With no real group effect lam grows without
    bound and the offsets vanish, so the model never does worse than the mean.
    """
    # One row per group, read three times below (spread, offsets, size check): fix it once.
    groups = train.groupBy(key).agg(F.sum(residual).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    groups = fixed(groups)
    moments = groups.agg(
        F.avg((F.col("_sum") / F.col("_n")) ** 2).alias("spread"),
        F.avg(F.lit(1.0) / F.col("_n")).alias("inverse_n"),
    ).first()
    between = 0.0 if moments is None or moments.spread is None else moments.spread - variance * moments.inverse_n
    if between <= 0.0:
        return groups.select(key, F.lit(0.0).alias("offset"))
    lam = variance / between
    return groups.select(key, (F.col("_sum") / (F.col("_n") + F.lit(lam))).alias("offset"))


def rating_prediction(star: Star) -> DataFrame:
    """view_id, predicted_rating in [1, 5] for unrated views and held-out labelled views.

    Labels are the 1-5 ratings of distinct view ids; ids ending in 0 are held out
    and never used to fit. The model is the classic baseline predictor: the mean
    training rating plus a per-user and then a per-title offset, each shrunk
    toward zero as much as the data's own spread between groups warrants, so
    sparse users and titles, or groups that do not really differ, fall back to
    the mean. Fitting is grouped aggregates plus two one-row summaries; scoring
    is two key joins.
    """
    views = dedupe_views(star.fact_view.select("view_id", "user_id", "title_id", "rating"))
    labelled = views.where(F.col("rating").between(1, 5))
    train = fixed(labelled.where(F.pmod("view_id", F.lit(10)) != 0))
    stats = train.agg(F.avg("rating").alias("mean"), F.var_pop("rating").alias("variance")).first()
    mean = stats["mean"] if stats and stats["mean"] is not None else 0.0
    variance = stats["variance"] if stats and stats["variance"] is not None else 0.0

    user_offset = _shrunken_offsets(train, "user_id", F.col("rating") - mean, variance).withColumnRenamed(
        "offset", "user_offset"
    )
    with_user = dimension_join(train, user_offset, "user_id")
    title_offset = _shrunken_offsets(
        with_user, "title_id", F.col("rating") - mean - F.col("user_offset"), variance
    ).withColumnRenamed("offset", "title_offset")

    targets = views.where(
        F.col("rating").isNull() | (F.col("rating").between(1, 5) & (F.pmod("view_id", F.lit(10)) == 0))
    )
    raw = F.lit(mean) + F.coalesce("user_offset", F.lit(0.0)) + F.coalesce("title_offset", F.lit(0.0))
    hot = HotKeys(star.fact_view, ["user_id", "title_id"])
    scored = dimension_join(with_spread(targets), user_offset, "user_id", "left", hot)
    scored = dimension_join(scored, title_offset, "title_id", "left", hot)
    return scored.select("view_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw)).alias("predicted_rating"))
