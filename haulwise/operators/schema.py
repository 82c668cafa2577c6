"""Output schemas: every query declares its columns as DDL and conforms to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the DDL's columns in order, cast to the declared types."""
    schema = _parse_datatype_string(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def schema_text(df: DataFrame) -> str:
    """``name type`` pairs in order, with Spark simple type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
