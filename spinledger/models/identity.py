"""Identity resolution: group accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.text import strip
from spinledger.operators.components import connected_components
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize


def identity_groups(silver_customers: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared tax ID, email or phone number.

    Each account is linked only to the lowest account ID with the same value. This keeps the edge count
    linear rather than quadratic, even when millions of accounts share a placeholder value.
    """
    accounts_df = materialize(
        silver_customers.where("id IS NOT NULL").select(
            "id",
            F.array(
                F.col("cpf").cast("string"),
                F.lower(strip(F.col("email"))),
                F.regexp_replace("telefone", r"\D+", ""),
            ).alias("contacts"),
        )
    )
    contacts_df = accounts_df.select(
        "id", F.posexplode("contacts").alias("kind", "value")
    ).where("value != ''")
    contact_stats_df = contacts_df.groupBy("kind", "value").agg(
        F.min("id").alias("lowest"), F.count("*").alias("holders")
    )
    edges_df = salted_lookup(
        contacts_df, contact_stats_df.where("holders > 1"), ["kind", "value"], ["id"]
    )

    components_df = connected_components(edges_df.select("id", "lowest")).toDF(
        "id", "group_id"
    )
    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups_df = accounts_df.join(components_df, "id", "left").selectExpr(
        "id", "coalesce(group_id, id) AS group_id"
    )
    return salted_lookup(
        account_groups_df, group_sizes_df, ["group_id"], ["id"]
    ).fillna({"group_size": 1})
