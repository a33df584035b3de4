"""Reading fields out of saved JSON registry responses.

Responses are parsed once into a ``VARIANT`` column.  A field is taken only
when it is a JSON string; numbers, objects, nulls and missing paths give
null, and a payload that is not JSON gives null everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_payload(c: str | Column = "payload") -> Column:
    """The payload as a variant; null when it is not JSON.

    The parser stops after the first value, so the payload is read as the only
    element of an array: text after the value makes that array malformed.
    """
    col = F.col(c) if isinstance(c, str) else c
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    return F.when(alone, F.try_parse_json(col))


def with_payloads(registry: DataFrame, name: str = "_v") -> DataFrame:
    """``(id, name)``: saved responses with their payloads parsed.

    Keys may repeat in a JSON object; the last one counts.  That is a setting of
    the session, which Spark reads when the expression is resolved.
    """
    conf, option = registry.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(option)
    conf.set(option, "true")
    try:
        return registry.select("id", parse_payload("payload").alias(name))
    finally:
        conf.set(option, before)


def is_json_object(variant_col: str) -> Column:
    """True when the parsed payload is a JSON object."""
    return F.coalesce(F.schema_of_variant(F.col(variant_col)).startswith("OBJECT"), F.lit(False))


def string_at(variant_col: str, path: str) -> Column:
    """The string at a JSON path of a variant column, else null."""
    node = f"variant_get(`{variant_col}`, '{path}')"
    return F.expr(
        f"CASE WHEN schema_of_variant({node}) = 'STRING' "
        f"THEN variant_get(`{variant_col}`, '{path}', 'string') END"
    )
