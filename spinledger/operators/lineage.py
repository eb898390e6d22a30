"""Row-level lineage: count the output rows each source row produces through a model's joins and filters.

Each source row gets a *trace*: a struct column with a hash of all its values plus any metadata needed later.
Models propagate traces by ending their select with ``*get_trace_columns(df)``, which is empty in a normal load.

Traces depend only on row content, so they are deterministic across task retries and sources need not be numbered or
copied. Duplicate rows share a trace and are counted together, since models treat them identically.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.runtime.frames import union_by_name

_TRACE_PREFIX = "_trace_of_"


def with_trace(rows: DataFrame, source: str, **notes: Column) -> DataFrame:
    """Add a trace column for ``source``. Sources traced together must have the same metadata fields in ``notes``."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = [
        expr for name in rows.columns for expr in (rows[name], rows[name].isNull())
    ]
    hashes = {f"_hash_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)}
    return rows.withColumn(
        _TRACE_PREFIX + source,
        F.struct(*[value.alias(name) for name, value in (notes | hashes).items()]),
    )


def get_trace_columns(*dfs: DataFrame) -> list[str]:
    """Return the names of the trace columns in the given DataFrames."""
    return [name for df in dfs for name in df.columns if name.startswith(_TRACE_PREFIX)]


def compute_row_lineage(
    sources: Iterable[DataFrame], results: Iterable[DataFrame]
) -> DataFrame:
    """Return each distinct ``trace`` with its source row count (``copies``) and result row count (``reach``)."""
    sources, results = list(sources), list(results)
    if missing_cols := set(get_trace_columns(*sources)) - set(
        get_trace_columns(*results)
    ):
        raise ValueError(
            f"no model keeps the traces of {', '.join(sorted(name[len(_TRACE_PREFIX) :] for name in missing_cols))}"
        )

    def explode_traces(rows: DataFrame, in_source: bool) -> DataFrame:
        return rows.select(
            F.explode(F.array(*get_trace_columns(rows))).alias("trace"),
            F.lit(in_source).alias("in_source"),
        )

    traces_df = union_by_name(
        [
            *(explode_traces(df, True) for df in sources),
            *(explode_traces(df, False) for df in results),
        ]
    )
    count_exprs = F.expr("count_if(in_source) AS copies"), F.expr(
        "count_if(NOT in_source) AS reach"
    )
    return traces_df.where("trace IS NOT NULL").groupBy("trace").agg(*count_exprs)


def records(sources: Iterable[DataFrame]) -> DataFrame:
    """Return the ``trace`` of every source row, with the row serialized as a JSON ``record``."""
    return union_by_name(
        df.select(
            F.col(name).alias("trace"),
            F.to_json(F.struct(*df.drop(name).columns)).alias("record"),
        )
        for df in sources
        for name in get_trace_columns(df)
    )
