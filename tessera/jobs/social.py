"""Social network reports over ``social_actions``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.spatial import index_places
from tessera.plans import social
from tessera.session import run_dir
from tessera.sources.io import read_table, write_table
from tessera.sources.versions import read_current, replace_partitions


def geo_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actions and active users nearest to each place."""
    places = read_table(spark, root, "places")
    return social.geo_activity(read_table(spark, root, "social_actions"), places, _place_index(spark, places))


def user_places(spark: SparkSession, root: str) -> DataFrame:
    """Home place, latest place and moves of every user."""
    return social.user_places(read_table(spark, root, "social_actions"), _place_index(spark, read_table(spark, root, "places")))


def nearby_contacts(spark: SparkSession, root: str) -> DataFrame:
    """People near each user who share a community with them, written as a mart and read from there."""
    return write_table(social.nearby_contacts(read_table(spark, root, "social_actions")), run_dir(spark, "nearby-contacts"))


def _place_index(spark: SparkSession, places: DataFrame) -> DataFrame:
    return index_places(places, run_dir(spark, "place-index"))


def first_action_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Communities that turn more of their members into writers than is usual."""
    return social.first_action_conversion(read_table(spark, root, "social_actions"))


def store_actions(actions: DataFrame, lake: str) -> DataFrame:
    """Put each action once into the lake, by date and type, and return the whole lake.

    All that the lake held of the dates loaded is replaced at once; other dates are not touched.  Folders are
    named by encoded types, so that any text can be a type; the rows keep it unchanged.
    """
    once = actions.dropDuplicates(["action_id"]).withColumns({
        "day": F.unix_date(F.to_date("action_ts")), "type_folder": F.concat(F.lit("type-"), F.url_encode("action_type"))})
    return replace_partitions(once, lake, "day", ["type_folder"]).select(*actions.columns)


def read_actions_of(spark: SparkSession, lake: str, day: dt.date) -> DataFrame:
    """The actions of one date; no other date is opened."""
    return read_current(spark, lake, [(day - dt.date(1970, 1, 1)).days]).drop("day")


def social_lake(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Store the actions by date and type, and list what each part of the lake holds."""
    stored = store_actions(read_table(spark, root, "social_actions"), lake or run_dir(spark, "social-lake"))
    return social.lake_listing(stored)
