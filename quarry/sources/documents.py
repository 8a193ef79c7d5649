"""JSON documents held in a text column, parsed into Spark VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import strip_text


def strict_json(text: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else; null otherwise.

    ``try_parse_json`` ignores what follows the first value, so the text must
    also parse as the only element of an array and as the value of an object.
    """
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & inside, F.try_parse_json(text))


def parse_documents(df: DataFrame, col: str, many: bool | str = False, name: str = "doc") -> DataFrame:
    """Parse strict JSON in ``col`` into one row per document.

    ``many`` is a boolean, or the name of a boolean column, saying whether
    the text holds an array of documents.  Outer white space is ignored.
    Rows whose text is not strict JSON, is not an object (or an array of
    objects when ``many``), are dropped; use
    :func:`quarry.plans.documents.parse_requests` to keep them with a reason.
    Adds ``position`` (index in the array, 0 for a lone object) and ``name``.
    """
    parsed = strict_json(strip_text(F.col(col)))
    many_col = F.col(many) if isinstance(many, str) else F.lit(bool(many))
    items = F.when(many_col, F.try_variant_get(parsed, "$", "array<variant>")) \
        .otherwise(F.when(F.schema_of_variant(parsed).startswith("OBJECT"), F.array(parsed)))
    objects = F.filter(items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    whole = F.when(F.size(objects) == F.size(items), objects)
    out = df.select("*", F.posexplode(whole).alias("position", name))
    return out.withColumn("position", F.col("position").cast("int"))
