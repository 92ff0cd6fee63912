"""Column expressions that several corpus operators share."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOC_ID = 2**63 - 1


def text_or_empty(text: str = "text") -> Column:
    """The text as valid UTF-8, with null read as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def digest(value: Column | str) -> Column:
    """A 128-bit hash, wide enough to tell apart the lines or vectors of any corpus."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def document_key() -> Column:
    """Identifies and orders documents even if ids are missing, which sorts last, or used twice."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("content"))


def with_struct_fields(rows: DataFrame, values: Column) -> DataFrame:
    """Add a struct's fields as columns, in place of any columns of the same names."""
    names = rows.select(values).schema[0].dataType.names
    return rows.withColumns({name: values[name] for name in names})


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, in loops too."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def with_struct_fields_once(rows: DataFrame, values: Column) -> DataFrame:
    """Like ``with_fields`` for a costly struct: a generator's output is never computed twice."""
    name = f"_{uuid4().hex}"
    return with_struct_fields(
        rows.withColumn(name, F.explode(F.array(values))), F.col(name)
    ).drop(name)
