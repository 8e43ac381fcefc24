"""Decoding of landed TVL poll responses.

Each payload row holds one HTTP response body. Bodies are parsed once with
`try_parse_json` into a VARIANT, so the JSON type of every entry and value is known
exactly (a number, a numeric string, a boolean and a null are told apart) and
malformed bodies become null instead of failing the job. All work stays inside the
row: the entry array is walked with higher-order functions, with no explode and no
shuffle, so one narrow stage serves every chain of every payload.

Source shapes:

- ``chainstats``: a JSON array of objects ``{"name", "tvl", ...}``.
- ``ledgerlens``: a JSON object ``{"asof", "data": [{"chain", "tvl_usd"}]}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per source: JSON path of the entry array, entry key of the chain name, entry key of the TVL.
SOURCE_SHAPES = {
    "chainstats": ("$", "name", "tvl"),
    "ledgerlens": ("$.data", "chain", "tvl_usd"),
}

_NUMERIC_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"


def _case_by_source(values: dict[str, str]) -> str:
    branches = " ".join(f"WHEN '{src}' THEN {expr}" for src, expr in values.items())
    return f"CASE source {branches} END"


def _by_shape(values: dict[str, str], shape: str | None) -> str:
    """SQL choosing a value by the row's source, or the fixed value of `shape`."""
    return values[shape] if shape else _case_by_source(values)


def entry_array(shape: str | None = None) -> Column:
    """The body's entry array as array<variant>, null when the body lacks its shape: the
    shape of its source, or the shape named by `shape` for every row."""
    return F.expr(_by_shape({
        src: f"try_variant_get(try_parse_json(body), '{path}', 'array<variant>')"
        for src, (path, _, _) in SOURCE_SHAPES.items()
    }, shape))


def with_entries(payloads: DataFrame, arr_col: str = "arr", shape: str | None = None) -> DataFrame:
    """Add `entries`: per body element (in array order) a struct of the object's string
    name (null for non-objects and names that are not strings) and its TVL as a finite
    double (null when missing, null, boolean or not convertible), plus `names`, the
    entry names alone. `shape_ok` tells whether the body had its source's shape.

    Each step is its own `transform`, so every variant is typed once per element."""
    name_key = _by_shape({src: f"'{k}'" for src, (_, k, _) in SOURCE_SHAPES.items()}, shape)
    value_key = _by_shape({src: f"'{k}'" for src, (_, _, k) in SOURCE_SHAPES.items()}, shape)
    steps = [
        f"transform({arr_col}, e -> try_variant_get(e, '$', 'map<string,variant>'))",
        f"transform(_e, m -> named_struct('nv', try_element_at(m, {name_key}), 'tv', try_element_at(m, {value_key})))",
        "transform(_e, s -> named_struct('nt', schema_of_variant(s.nv), 'nv', s.nv, "
        "'tt', schema_of_variant(s.tv), 'tv', s.tv))",
        "transform(_e, s -> named_struct("
        "'name', CASE WHEN s.nt = 'STRING' THEN variant_get(s.nv, '$', 'string') END, "
        "'raw', CASE WHEN s.tt = 'STRING' THEN try_cast(variant_get(s.tv, '$', 'string') AS DOUBLE) "
        f"WHEN s.tt IN {_NUMERIC_TYPES} OR s.tt LIKE 'DECIMAL%' THEN try_variant_get(s.tv, '$', 'double') END))",
        "transform(_e, s -> named_struct('name', s.name, "
        "'tvl', CASE WHEN isnan(s.raw) OR abs(s.raw) = double('Infinity') THEN NULL ELSE s.raw END))",
    ]
    df = payloads.withColumn(arr_col, entry_array(shape)).withColumn("shape_ok", F.col(arr_col).isNotNull())
    for step in steps:
        df = df.withColumn("_e", F.expr(step))
    return (df.withColumnRenamed("_e", "entries")
            .withColumn("names", F.transform("entries", lambda e: e["name"]))
            .drop(arr_col))


def http_ok() -> Column:
    """The poll got a response below 400."""
    return F.col("http_status").isNotNull() & (F.col("http_status") < 400)


def first_entry_index(chain: Column) -> Column:
    """1-based index of the first entry whose name equals `chain` exactly, 0 when none."""
    return F.coalesce(F.array_position("names", chain), F.lit(0))


def first_entries() -> Column:
    """Entries that are the first with their name in the payload, with their 0-based position;
    later entries of the same name and entries without a string name are left out."""
    return F.expr(
        "filter(transform(entries, (e, i) -> named_struct('pos', i, 'chain', e.name, 'tvl_usd', e.tvl, "
        "'first', e.name IS NOT NULL AND array_position(names, e.name) = i + 1)), "
        "y -> y.first)"
    )
