"""Entity resolution for customer ids that belong to the same buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    sha2,
    to_json,
    unhex,
    when,
)

from starwharf.functions.raw_text import clean_column, parse_as
from starwharf.operators.components import find_connected_components
from starwharf.operators.joins import join_lookups
from starwharf.schemas import ColumnKind
from starwharf.storage import materialise

EMAIL_COLUMN = "customer_email"
POSTAL_IDENTITY_COLUMNS = (
    "customer_fname",
    "customer_lname",
    "customer_street",
    "customer_zipcode",
)


def link_customer_ids(raw: DataFrame) -> DataFrame:
    """Assign each customer id a ``buyer_id`` (the smallest linked id) and an ``id_count``.

    Ids are linked transitively by a shared email address, or a shared name and postal address.
    Each id gets an edge only to the smallest id with the same match key, so the edge count grows
    linearly rather than quadratically with the number of ids sharing that key.
    """
    match_keys = materialise(_hash_match_keys(raw), "buyer-evidence")
    valid_keys = match_keys.where(isnotnull("evidence"))
    shared_keys = (
        valid_keys.groupBy("evidence")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .where(col("first_id") < col("last_id"))
    )
    edges = join_lookups(
        valid_keys, [(shared_keys, ["evidence"])], spread_by="customer_id", how="inner"
    )
    components = find_connected_components(
        edges.select("customer_id", "first_id")
    ).toDF("customer_id", "buyer_id")

    component_sizes = components.groupBy("buyer_id").agg(
        (count("*") + 1).alias("id_count")
    )
    buyers = (
        match_keys.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("buyer_id", coalesce("buyer_id", "customer_id"))
    )
    return join_lookups(
        buyers, [(component_sizes, ["buyer_id"])], spread_by="customer_id"
    ).select("customer_id", "buyer_id", coalesce("id_count", lit(1)).alias("id_count"))


def _hash_match_keys(raw: DataFrame) -> DataFrame:
    """Return each customer id with its hashed match keys, so plaintext PII is never stored."""

    def normalise(name: str) -> Column:
        return lower(parse_as(ColumnKind.LABEL, name))

    email_key = when(col(EMAIL_COLUMN).contains("@"), array(normalise(EMAIL_COLUMN)))
    postal_key = array(*map(normalise, POSTAL_IDENTITY_COLUMNS))
    match_keys = array(email_key, when(forall(postal_key, isnotnull), postal_key))
    return (
        raw.select("customer_id", EMAIL_COLUMN, *POSTAL_IDENTITY_COLUMNS)
        .distinct()
        .select(clean_column("customer_id"), explode(match_keys).alias("identity"))
        .where(isnotnull("customer_id"))
        .select("customer_id", unhex(sha2(to_json("identity"), 256)).alias("evidence"))
        .distinct()
    )
