"""As-of joins by key and date tolerance that avoid a per-key Cartesian product.

Rows are first aggregated by key and date, so ordered scans are bounded by the number of dates rather than the number
of rows per key. The results are joined back to the rows with a salted lookup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.operators.lookups import salted_lookup
from spinledger.operators.numbering import number_rows
from spinledger.runtime.scratch import materialize


def find_rows_without_predecessor(
    df: DataFrame, start_col: str, end_col: str, date_col: str, max_days: int
) -> DataFrame:
    """Return rows whose ``start_col`` matches no other row's ``end_col`` from 0 to ``max_days`` days earlier.

    A row can precede many rows, but not itself. Rows with a null start value or date have no predecessor. The input is
    scanned several times, so it should be materialized.
    """
    _validate_day_span(max_days)
    values_df = df.select(
        date_col, F.posexplode(F.array(start_col, end_col)).alias("_is_end", start_col)
    )
    daily_df = (
        values_df.dropna()
        .groupBy(start_col, date_col)
        .agg(F.sum("_is_end").alias("_ends"), F.count("*").alias("_all"))
    )
    lookback_window = (
        Window.partitionBy(start_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff(
        date_col,
        F.max(F.when(F.col("_ends") > 0, F.col(date_col))).over(lookback_window),
    )
    # If exactly one row ends with the value that day, it precedes all others but may have no predecessor itself.
    candidates_df = daily_df.withColumn("_waited", gap_days).where(
        f"_all > _ends AND _ends < 2 AND ifnull(_waited > {max_days:d}, true)"
    )
    joined_df = salted_lookup(
        df,
        materialize(candidates_df.select(start_col, date_col, "_ends")),
        [start_col, date_col],
        how="inner",
    )
    unmatched_df = joined_df.where(
        (F.col("_ends") == 0) | (F.col(start_col) == F.col(end_col))
    ).drop("_ends")
    return unmatched_df.unionByName(df.where(F.isnull(start_col) | F.isnull(date_col)))


def match_one_to_one(
    df: DataFrame,
    is_claim: Column,
    keys: Sequence[str],
    date_col: str,
    tiebreakers: Sequence[str],
    max_days: int,
) -> DataFrame:
    """Greedily match claims to offers one-to-one. Each input row appears once, as a ``claim`` or ``offer`` struct.

    In order of ``date_col`` and ``tiebreakers``, each claim is matched to the first unmatched offer with the same
    ``keys`` dated 0 to ``max_days`` days later. Unmatched rows, including those with a null key or date, are paired
    with null.

    All rows are numbered in that order. Each day's claims then match a contiguous range of offers, so only the range
    boundaries have to be computed sequentially.
    """
    _validate_day_span(max_days)
    tagged_df = df.select(
        *keys,
        date_col,
        *tiebreakers,
        is_claim.eqNullSafe(True).alias("_claims"),
        F.struct("*").alias("_row"),
    )
    # The salt splits up tied rows, whose relative order does not matter.
    sort_cols = [*keys, "_claims", date_col, *tiebreakers, "_salt"]
    numbered_df = number_rows(
        tagged_df.withColumn("_salt", F.spark_partition_id()),
        "_no",
        *sort_cols,
        data_type="bigint",
    )
    claims_df = numbered_df.where("_claims")
    offers_df = numbered_df.where("NOT _claims")

    ranges_df = materialize(
        _compute_offer_ranges(
            numbered_df.dropna(subset=[*keys, date_col]), keys, date_col, max_days
        )
    )
    offer_no_expr = "_first_offer + _no - _first_claim"
    matched_df = salted_lookup(
        claims_df, ranges_df, [*keys, date_col], ["_no"]
    ).selectExpr(
        f"if({offer_no_expr} < _end_offer, {offer_no_expr}, -_no) AS _no",
        "_row AS claim",
    )
    return matched_df.join(
        offers_df.selectExpr("_no", "_row AS offer"), "_no", "full"
    ).drop("_no")


def _compute_offer_ranges(
    numbered_df: DataFrame, keys: Sequence[str], date_col: str, max_days: int
) -> DataFrame:
    """Return the first claim number and the range of matched offer numbers for each key and date."""
    daily_df = numbered_df.groupBy(*keys, date_col).agg(
        F.expr("min(if(_claims, _no, null)) AS _first_claim"),
        F.expr("count_if(_claims) AS _wanted"),
        F.expr("min(if(_claims, null, _no)) AS _first_offer"),
        F.expr("max(if(_claims, null, _no)) + 1 AS _end_offer"),
    )
    lookahead_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(0, max_days)
    )
    offer_bounds = {
        "_first_offer": F.min("_first_offer").over(lookahead_window),
        "_end_offer": F.max("_end_offer").over(lookahead_window),
    }

    def allocate_offers(acc: Column, day: Column) -> Column:
        start = F.greatest(
            day["_first_offer"], F.try_element_at(acc, F.lit(-1))["_end_offer"]
        )
        end = F.least(start + day["_wanted"], day["_end_offer"])
        return F.array_append(
            acc, day.withField("_first_offer", start).withField("_end_offer", end)
        )

    return (
        daily_df.withColumns(offer_bounds)
        .where("_wanted > 0 AND _first_offer IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(date_col, "_first_claim", "_wanted", *offer_bounds)
                )
            ).alias("_days")
        )
        .select(
            *keys,
            F.inline_outer(
                F.aggregate("_days", F.slice("_days", 1, 0), allocate_offers)
            ),
        )
    )


def _validate_day_span(max_days: int) -> None:
    if max_days < 0:
        raise ValueError("the number of days must not be negative")
