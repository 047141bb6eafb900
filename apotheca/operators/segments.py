"""Group outlets that sell a similar mix of drug classes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.joins import materialize

STARTS = 8  # k-means ends in a local optimum, so the best of several starts is taken


def class_profiles(current: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Each outlet's share of units per drug class, as an array; outlets without sales are left out."""
    sums = current.groupBy("outlet_id").agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in config.measures])
    total = sum((F.col(m) for m in config.measures[1:]), F.col(config.measures[0]))
    shares = F.array(*[F.try_divide(F.col(m), total) for m in config.measures])
    return sums.where(total > 0).select("outlet_id", shares.alias("profile"))


def _distance(centre: Column) -> Column:
    squares = F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance to the nearest centre and its place in the list; the first of equally near ones."""
    known = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return F.array_min(F.transform(known, lambda c, i: F.struct(_distance(c).alias("distance"), i.alias("place"))))


def _first_centres(profiles: DataFrame, k: int) -> list[list[float]]:
    different = [r.profile for r in profiles.select("profile").distinct().orderBy("profile").limit(k + 1).collect()]
    if len(different) <= k:
        return different
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    models = [KMeans(k=k, seed=seed, maxIter=50).fit(vectors) for seed in range(STARTS)]
    best = min(models, key=lambda m: (-len(m.clusterCenters()), m.summary.trainingCost))
    return [list(c) for c in best.clusterCenters()]


def outlet_segments(current: DataFrame, k: int = 4, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Each outlet's segment and its distance from the segment's mean profile.

    There are ``k`` segments, or one per profile if fewer differ, and none is empty. Segments are
    numbered by falling size, equal ones by their least outlet. Only ``k`` centres ever reach the
    driver. After k-means, outlets and centres are settled until no outlet moves any more.
    """
    profiles = materialize(class_profiles(current, config).orderBy("outlet_id"), "class_profiles")
    centres, before = _first_centres(profiles, k), None
    if not centres:
        return profiles.select("outlet_id", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    size = len(config.measures)
    # decimals add up to the same mean in any order
    means = F.array(*[F.avg(F.col("profile")[i].cast("decimal(28,18)")).cast("double") for i in range(size)])
    while centres != before:
        before = centres
        placed = profiles.select("outlet_id", "profile", _nearest(centres).alias("near")).groupBy("near.place").agg(
            means.alias("centre"), F.count("*").alias("outlets"), F.min("outlet_id").alias("least"),
            F.max(F.struct("near.distance", "profile")).alias("farthest"),
        )
        found = placed.orderBy("place").collect()
        # a centre that no outlet is nearest to moves to the outlets farthest from theirs
        spare = sorted((r.farthest for r in found), reverse=True)[: len(centres) - len(found)]
        centres = [r.centre for r in found] + [r.profile for r in spare]
    order = sorted(range(len(found)), key=lambda i: (-found[i].outlets, found[i].least))
    near = profiles.select("outlet_id", _nearest([centres[i] for i in order]).alias("near"))
    return near.select("outlet_id", (F.col("near.place") + 1).alias("segment"), "near.distance")
