"""Extract typed columns from JSON payloads, parsing each payload once."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_text import read_json
from spinledger.functions.text import has_text, null_if_empty


@dataclass(frozen=True)
class Field:
    """The JSON path and parsing options for a payload field.

    The value is null if the key is missing, holds a JSON null, or the payload is not a JSON object.
    """

    path: str
    """Case-sensitive key, in dot notation for nested keys."""
    parse: Callable[[Column], Column] | None = None
    """Converts the raw text to the column value, returning null if it cannot be parsed."""
    fallback: str | None = None
    """Alternative path, used when ``path`` yields null."""
    array: bool = False
    """Whether the key holds an array. If ``parse`` is set, only the first element is used."""
    checked: bool = True
    """Whether an unparseable value is a data quality error that fails a strict load."""
    digits: bool = False
    """Whether the value is an identifier whose digits must be preserved even if it arrives as a JSON float."""

    @property
    def spellings(self) -> list[str]:
        return [self.path, self.fallback] if self.fallback else [self.path]


type Layout = Mapping[str, Field]


def select_fields(layout: Layout, *names: str) -> Layout:
    """Return a subset of the layout, so that the parser skips unneeded keys."""
    return {name: layout[name] for name in names}


def read_fields(rows: DataFrame, layout: Layout, *keep_cols: Column | str) -> DataFrame:
    """Select ``keep_cols``, followed by one column per layout field, extracted from ``payload``."""
    field_cols = [_build_field_column(name, field) for name, field in layout.items()]
    return _with_parsed_payload(rows, layout.values()).select(*keep_cols, *field_cols)


def find_unparseable_fields(
    rows: DataFrame, layout: Layout, *keep_cols: Column | str
) -> DataFrame:
    """Return a row with ``field`` and ``raw_value`` for each non-blank checked value that fails to parse."""
    checked_fields = [
        field for field in layout.values() if field.parse and field.checked
    ]
    return _with_parsed_payload(rows, checked_fields).select(
        *keep_cols, F.inline(unreadable(layout))
    )


def unreadable(layout: Layout) -> Column:
    """Build an array of parse errors that ``read_fields`` can select without parsing the payload again."""
    parse_errors = []
    for field in layout.values():
        for path in field.spellings if field.parse and field.checked else ():
            text = _extract_field_text(field, path)
            parse_error = F.struct(F.lit(path).alias("field"), text.alias("raw_value"))
            parse_errors.append(
                F.when(field.parse(text).isNull() & has_text(text), parse_error)
            )
    return F.array_compact(F.array(*parse_errors))


def _with_parsed_payload(rows: DataFrame, fields: Iterable[Field]) -> DataFrame:
    schema_tree: dict = {}
    for field in fields:
        for path in field.spellings:
            *parents, leaf = path.split(".")
            parent_node = reduce(
                lambda node, key: node.setdefault(key, {}), parents, schema_tree
            )
            parent_node[leaf] = "array<string>" if field.array else "string"
    # The generator blocks predicate pushdown, which would parse the payload again for each filter.
    return rows.select(
        "*",
        F.explode(F.array(read_json(F.col("payload"), _build_ddl(schema_tree)))).alias(
            "_document"
        ),
    )


def _build_ddl(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return f"struct<{', '.join(f'`{key}`: {_build_ddl(child)}' for key, child in node.items())}>"


def _extract_field_text(field: Field, path: str) -> Column:
    text = F.col(f"_document.{path}")
    if field.digits:
        # from_json renders large floats in scientific notation, so extract the original digits from the payload.
        raw_number = null_if_empty(
            F.regexp_extract("payload", rf'"{path}"\s*:\s*(-?\d+\.\d+)\s*[,}}]', 1)
        )
        return F.when(text.contains("E"), F.ifnull(raw_number, text)).otherwise(text)
    return F.get(text, 0) if field.array and field.parse else text


@lru_cache(maxsize=1024)
def _build_field_column(name: str, field: Field) -> Column:
    text = reduce(
        F.ifnull, [_extract_field_text(field, path) for path in field.spellings]
    )
    return (field.parse(text) if field.parse else text).alias(name)
