"""Detect constraint violations and duplicate lookup keys that would break or silently distort the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.text import normalize_text
from spinledger.operators.constraints import violations
from spinledger.runtime.frames import union_by_name
from spinledger.schemas import TABLES


def find_constraint_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Return violations of a table's declared key and not-null constraints."""
    spec = TABLES[table_name]
    return violations(df, spec.key, spec.required).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def ambiguous_lookups(
    dim_coupons: DataFrame,
    dim_payment_methods: DataFrame,
    dim_machines: DataFrame,
    category_catalog: DataFrame,
) -> DataFrame:
    """Return lookup keys that match multiple dimension rows. Joining on such a key duplicates fact rows."""
    lookups = {
        "dim_coupons": dim_coupons.select(normalize_text("ds_cupom")),
        "dim_payment_methods": dim_payment_methods.select(
            normalize_text("ds_tipo"), "ds_bandeiracartao", "ds_tipopagamento"
        ),
        "dim_machines": dim_machines.dropna(subset=["ds_maquina", "ds_servico"]).select(
            F.col("cd_lavanderia").cast("string"),
            normalize_text("ds_maquina"),
            normalize_text("ds_servico"),
        ),
        "category_catalog": category_catalog.select("descricao"),
    }
    key_columns = ["key_1", "key_2", "key_3"]
    lookup_keys = union_by_name(
        df.toDF(*key_columns[: len(df.columns)]).withColumn("table_name", F.lit(name))
        for name, df in lookups.items()
    )
    key_counts = (
        lookup_keys.where("key_1 IS NOT NULL")
        .groupBy("table_name", *key_columns)
        .agg(F.count("*").alias("members"))
    )
    return key_counts.where("members > 1")
