"""Where the users of a social network act, whom they could meet there, and how well communities turn members into writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import safe_div
from tessera.operators.relational import top_n_per_group
from tessera.operators.spatial import cube, cube_numbers_around, distance_m, nearest_place, valid_position, with_point
from tessera.session import ensure_checkpoint_dir, run_dir
from tessera.sources.io import write_table

#: Contacts are suggested up to this distance, and so many for each user.
CONTACT_METRES, CONTACTS = 1000, 10
#: A search for contacts begins at a distance for which a community has at most so many members in one cube.
CROWD = 200


def located_actions(actions: DataFrame, index: DataFrame) -> DataFrame:
    """Every action that has a position, once, with the nearest of the places in ``index`` and its distance_m."""
    columns = ["action_id", "user_id", "action_ts", "action_type", "lat", "lon"]
    return nearest_place(actions.select(*columns), "action_id", index)


def geo_activity(actions: DataFrame, places: DataFrame, index: DataFrame) -> DataFrame:
    """Monthly actions nearest to each place: messages, reactions, subscriptions, all actions and active users."""
    kinds = {"messages": "message", "reactions": "reaction", "subscriptions": "subscription"}
    monthly = located_actions(actions, index).groupBy(F.trunc("action_ts", "month").alias("month"), "place_id").agg(
        *[F.count_if(F.col("action_type") == kind).alias(name) for name, kind in kinds.items()],
        F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users"))
    names = places.groupBy("place_id").agg(F.min("kind").alias("kind"), F.min("name").alias("place"))
    return monthly.join(names, "place_id").select("month", "place_id", "kind", "place", *kinds, "actions", "users")


def user_places(actions: DataFrame, index: DataFrame) -> DataFrame:
    """Each user's home (the place with the most days of activity), latest place and number of moves.

    A move is an action near another place than the action before.  Moves are counted within each day
    first and then between days, so a very active user is not sorted in one task.  The places are
    stored, as homes and moves both need them.
    """
    located = write_table(located_actions(actions, index).where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("action_ts").alias("day"), F.struct("action_ts", "action_id").alias("at"), "place_id"),
        run_dir(actions.sparkSession, "located-actions"))
    before = F.lag("place_id").over(Window.partitionBy("user_id", "day").orderBy("at"))
    days = located.withColumn("before", before).groupBy("user_id", "day").agg(
        F.count_if(F.col("before") != F.col("place_id")).alias("moves"),
        F.min_by("place_id", "at").alias("first"), F.max_by("place_id", "at").alias("last"))
    day_before = F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))
    users = days.withColumn("before", day_before).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"), F.max_by("last", "day").alias("last_place_id"),
        (F.sum("moves") + F.count_if(F.col("before") != F.col("first"))).alias("moves"))
    homes = (located.select("user_id", "place_id", "day").distinct().groupBy("user_id", "place_id")
             .agg(F.count(F.lit(1)).alias("days"))
             .groupBy("user_id").agg(F.max_by("place_id", F.struct("days", -F.col("place_id"))).alias("home_place_id")))
    return users.join(homes, "user_id").select("user_id", "days", "home_place_id", "last_place_id", "moves")


def positions_and_communities(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user_id, lat, lon) of each user's latest located action, and (user_id, community_id) of current members."""
    known = actions.where(F.col("user_id").isNotNull())
    latest = F.max_by(F.struct("lat", "lon"), F.struct("action_ts", "action_id"))
    positions = known.where(valid_position()).groupBy("user_id").agg(latest.alias("at")).select("user_id", "at.*")
    last = F.max_by("action_type", F.struct("action_ts", "action_id"))
    members = (known.where(F.col("action_type").isin("join", "leave") & F.col("community_id").isNotNull())
               .groupBy("user_id", "community_id").agg(last.alias("last")).where("last = 'join'").select("user_id", "community_id"))
    return positions, members


def nearby_contacts(actions: DataFrame) -> DataFrame:
    """Up to ten people near each user who share a community with them, nearest first.

    The search begins at a short distance and widens only for users who have not found enough people, so
    crowded places don't bring everyone together with everyone.  Of a community's members at the very same
    position only those with the lowest ids can be among the ten.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    positions, members = positions_and_communities(actions)
    placed = with_point(members.join(positions, "user_id")).checkpoint()
    others = (top_n_per_group(placed, ["lat", "lon", "community_id"], [("user_id", True)], CONTACTS + 1)
              .select("community_id", F.col("user_id").alias("contact_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "x", "y", "z").checkpoint())
    edges = {radius: 4 * (radius + 1) for radius in (CONTACT_METRES // 4**k for k in range(4))}  # of the cubes in which a search looks
    point = [F.col(c) for c in "xyz"]

    def crowd(radius: int) -> int:
        """Most members that a community has in one cube."""
        return others.groupBy("community_id", cube(*point, edges[radius])).count().agg(F.max("count")).first()[0] or 0
    first = next((radius for radius in edges if crowd(radius) <= CROWD), min(edges))

    waiting, found = placed, []
    for radius in sorted(r for r in edges if r >= first):
        here = waiting.select("user_id", "community_id", "lat", "lon", F.explode(cube_numbers_around(*point, edges[radius])).alias("cube"))
        near = (here.join(others.withColumn("cube", cube(*point, edges[radius])).drop("x", "y", "z"), ["community_id", "cube"]).where("user_id <> contact_id")
                .withColumn("distance_m", distance_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))).where(F.col("distance_m") <= radius)
                .select("user_id", "contact_id", "distance_m").distinct())
        ranked = top_n_per_group(near, ["user_id"], [("distance_m", True), ("contact_id", True)], CONTACTS, "rank")
        if radius < CONTACT_METRES:
            ranked = ranked.checkpoint()
            full = ranked.where(F.col("rank") == CONTACTS).select("user_id")
            waiting, ranked = waiting.join(full, "user_id", "left_anti").checkpoint(), ranked.join(full, "user_id", "left_semi")
        found.append(ranked)
    contacts = found[0]
    for further in found[1:]:
        contacts = contacts.unionByName(further)
    members = placed.select("user_id", "community_id")  # everyone here has a position
    shared = (contacts.join(members, "user_id").join(members.withColumnRenamed("user_id", "contact_id"), ["contact_id", "community_id"])
              .groupBy("user_id", "contact_id", "rank", "distance_m").agg(F.count(F.lit(1)).alias("shared_communities")))
    return shared.select("user_id", "contact_id", "rank", "distance_m", "shared_communities")


def first_action_conversion(actions: DataFrame) -> DataFrame:
    """Communities whose members write a first message more often than members do overall.

    A member counts as a writer with a message in the community at or after they first joined it.
    ``overall`` is the share of writers among the memberships of all communities.
    """
    joined = F.min(F.when(F.col("action_type") == "join", F.col("action_ts")))
    wrote = F.max(F.when(F.col("action_type") == "message", F.col("action_ts")))
    members = (actions.where(F.col("community_id").isNotNull() & F.col("user_id").isNotNull()
                             & F.col("action_type").isin("join", "message"))
               .groupBy("community_id", "user_id").agg(joined.alias("joined"), wrote.alias("wrote"))
               .where(F.col("joined").isNotNull()))
    rates = members.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("wrote") >= F.col("joined")).alias("writers"))
    overall = rates.agg(F.sum("writers") / F.sum("members")).scalar()
    return (rates.withColumn("conversion", safe_div("writers", "members")).withColumn("overall", overall)
            .where(F.col("conversion") > F.col("overall")))


def lake_listing(actions: DataFrame) -> DataFrame:
    """Actions, users and located actions of every date and type."""
    return actions.groupBy(F.to_date("action_ts").alias("action_date"), "action_type").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users"), F.count_if(valid_position()).alias("located"))
