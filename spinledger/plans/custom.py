"""User-defined gold tables."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spinledger.errors import LoadError
from spinledger.models.tables import Model, Tables
from spinledger.storage.warehouse import Warehouse

STEP_KINDS = ("sql", "sql_with_params", "function")

_TABLE_PLACEHOLDER_PATTERN = r"\{([A-Za-z]\w*)\}"


@dataclass(frozen=True)
class Step:
    """A target table and its definition, which may read any model or the output of earlier steps.

    SQL references tables as ``{silver_sales}`` and parameters as ``:minimum``; literal braces must be
    doubled. A function receives its input tables by parameter name.
    """

    table: str
    kind: str
    definition: str | Model
    parameters: Mapping[str, object] = field(default_factory=dict)


def run_steps(
    warehouse: Warehouse, steps: Sequence[Step], tables: Tables | None = None
) -> dict[str, DataFrame]:
    """Run the steps in order, overwriting each target table, and return the stored rows by table name.

    All step kinds and table names are validated before any write. The first error aborts the remaining steps.
    """
    tables = tables or Tables(warehouse.stored)
    if unknown_kinds := [step.kind for step in steps if step.kind not in STEP_KINDS]:
        raise ValueError(
            f"unknown kind of step {unknown_kinds[0]!r}; choose from {', '.join(STEP_KINDS)}"
        )
    targets = [warehouse.custom(step.table) for step in steps]
    for step, target in zip(steps, targets, strict=True):
        try:
            if step.kind == "function":
                result_df = tables.apply(step.definition, **step.parameters)
            else:
                inputs = {
                    name: tables[name]
                    for name in re.findall(_TABLE_PLACEHOLDER_PATTERN, step.definition)
                }
                result_df = warehouse.spark.sql(
                    step.definition, dict(step.parameters), **inputs
                )
            tables[step.table] = target.stage(result_df).replace().rows
        except Exception as error:
            raise LoadError(step.table, error) from error
    return {step.table: tables[step.table] for step in steps}
