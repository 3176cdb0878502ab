"""User ids that belong together by shared e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.functions import email_key
from userlake.functions.text import address_key
from userlake.operators.components import connected_components
from userlake.settle import settle


def linked_accounts(df: DataFrame) -> DataFrame:
    """Groups of ids connected by shared addresses, however many steps it takes:
    ``id``, ``group_id`` (the least id of the group) and ``group_size``, for groups of two
    or more.

    Each id of an address is linked to the least one only, so an address shared by
    very many ids gives one link for each of them. Rows without an id or with a blank
    address are ignored."""
    uses = settle(
        df.where(F.col("id").isNotNull() & address_key("email").isNotNull())
        .select("id", email_key("email").alias("email"))
        .distinct(),
        "address-uses",
    )
    shared = uses.groupBy("email").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    roots = settle(connected_components(uses.join(shared, "email").select(F.col("id").alias("a"), "b")), "account-groups")
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return roots.join(sizes, "root").select(F.col("node").alias("id"), F.col("root").alias("group_id"), "group_size")
