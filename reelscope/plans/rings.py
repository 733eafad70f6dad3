"""Accounts that may push films together: the most densely linked users and films.

A link is a user's top score for a film; links to popular films weigh less.  A group's
density is the weight of the links inside it, divided by its number of members.

Members whose links weigh less than the density of what is left can't be in the densest
group, so they are removed until none is left.  A proof then shows how good the rest is:
every link divides its weight between its two ends, and no group is denser than its
members' mean load.  Links move weight to their lighter end until the heaviest loads show
that nothing beats the group found by more than the allowed error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.workspace import written

TOP_SCORE = 5
USER, FILM = "user", "film"
ENDS = {USER: "userId", FILM: "movieId"}


def top_score_links(ratings: DataFrame, popularity_offset: float = 5.0) -> DataFrame:
    """One row per user and film with a top score: userId, movieId, weight."""
    known = ratings.where((F.col("rating") == TOP_SCORE) & F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    links = written(known.select("userId", "movieId").distinct(), "top-scores")
    films = links.groupBy("movieId").agg((1 / F.log(F.count("*") + popularity_offset)).alias("weight"))
    return written(links.join(written(films, "film-weights"), "movieId"), "weighted-links")


def by_member(rows: DataFrame, **values: tuple[Column, Column]) -> DataFrame:
    """kind, id and sums over a member's ``rows`` of ``values``, given as (for users, for films).

    Written, so that a join with it can split the links of a very popular film.
    """
    sides = [
        rows.groupBy(F.lit(kind).alias("kind"), F.col(key).alias("id")).agg(
            *(F.sum(value[place]).alias(name) for name, value in values.items())
        )
        for place, (kind, key) in enumerate(ENDS.items())
    ]
    return written(sides[0].union(sides[1]), "members")


def with_ends(links: DataFrame, members: DataFrame, *names: str) -> DataFrame:
    """``links`` between ``members``, with each end's values as user_<name> and film_<name>."""
    for kind, key in ENDS.items():
        side = members.where(F.col("kind") == kind)
        links = links.join(side.select(F.col("id").alias(key), *(F.col(n).alias(f"{kind}_{n}") for n in names)), key)
    return links


def densest_core(links: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The links and members left once no member has less weight than the density, and that density."""
    while True:
        members = by_member(links, weight=(F.col("weight"), F.col("weight")))
        density = members.agg(F.sum("weight") / 2 / F.count("*")).first()[0] or 0.0
        # Sums differ in their last digits with the order of rows.
        strong = members.where(F.col("weight") >= density * (1 - 1e-9))
        if members.count() == strong.count():
            return links, members, density
        links = written(with_ends(links, strong), "core-links")


def densest_group(links: DataFrame, error: float = 0.05, max_steps: int = 200) -> DataFrame:
    """Members (kind, id) of a group whose density is at most ``error`` below the highest.

    Raises if ``max_steps`` don't suffice to prove it.
    """
    links, group, best = densest_core(links)
    if best == 0:
        return group.select("kind", "id")
    heaviest = links.agg(F.max("weight")).first()[0]
    square = F.col("weight") * F.col("weight")
    pace = F.col("weight") / (2 * F.greatest("user_square", "film_square"))
    links = with_ends(links, by_member(links, square=(square, square)), "square")
    links = links.select("userId", "movieId", "weight", pace.alias("pace"), F.lit(0.5).alias("share"), F.lit(0.5).alias("before"))

    for step in range(max_steps):
        links = written(links, "shared-links")
        loads = by_member(links, load=(F.col("weight") * F.col("share"), F.col("weight") * (1 - F.col("share"))))
        links = written(with_ends(links, loads, "load"), "loaded-links")

        # Groups of all members above some load, by hundredths of its logarithm.
        level = lambda load: F.floor(100 * F.log(F.greatest(load, F.lit(1e-9))))
        sizes = loads.groupBy(level(F.col("load")).alias("level")).agg(F.count("*").alias("members"), F.lit(0.0).alias("weight"))
        inside = links.groupBy(level(F.least("user_load", "film_load")).alias("level")).agg(F.lit(0).alias("members"), F.sum("weight"))
        members = weight = 0
        for row in sizes.union(inside).groupBy("level").agg(F.sum("members"), F.sum("weight")).orderBy(F.desc("level")).collect():
            members, weight = members + row[1], weight + row[2]
            if members and weight / members > best * (1 + 1e-9):
                best, group = weight / members, loads.where(level(F.col("load")) >= row[0])

        # A group of n has at most n * n / 4 links, so one that beats the goal has more
        # than this many members, and their mean load is at most that of the heaviest.
        goal = best / (1 - error)
        least = max(int(4 * goal / heaviest), 1)
        if loads.orderBy(F.desc("load")).limit(least).agg(F.avg("load")).first()[0] <= goal:
            return group.select("kind", "id")
        share = F.col("share") + (F.col("film_load") - F.col("user_load")) * F.col("pace")
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
        ahead = share + step / (step + 3) * (share - F.col("before"))
        links = links.select(
            "userId", "movieId", "weight", "pace",
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), ahead)).alias("share"), share.alias("before"),
        )
    raise ArithmeticError(f"no proof within {max_steps} steps")


def rating_ring(ratings: DataFrame, error: float = 0.05) -> DataFrame:
    """The members of the densest group: kind, id, links (inside the group) and all_links.

    Repeated scores count once, and films need not be in the catalogue.
    """
    links = top_score_links(ratings)
    group = written(densest_group(links, error), "ring")
    one = (F.lit(1), F.lit(1))
    inside = by_member(with_ends(links, group), links=one)
    return group.join(inside, ["kind", "id"]).join(by_member(links, all_links=one), ["kind", "id"])
