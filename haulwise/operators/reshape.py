"""Reshaping operators: id lists in text cells and region lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_id_list(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per integer in a bracketed, comma-separated id list (e.g. '[12, 7, #N/D]').

    Brackets are stripped, pieces trimmed, and only whole integers kept;
    rows with no integer vanish. ``keep`` columns are carried along.
    """
    pieces = F.split(F.regexp_replace(F.col(col), r"[\[\]]", ""), ",")
    ints = F.transform(F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p.rlike(r"^[+-]?\d+$")),
                       lambda p: p.cast("bigint"))
    return df.select(*keep, F.explode(ints).alias("id"))


def attach_region(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the region of each address from a (city, state, region) gazetteer that may repeat rows.

    City and state match after trimming and case folding; accents matter.
    The gazetteer is reduced to one region per (city, state) before a left
    join, so repeated or conflicting entries never multiply addresses.
    """
    def key(city, state):
        return [F.lower(F.trim(city)).alias("_city"), F.upper(F.trim(state)).alias("_state")]

    gz = gazetteer.select(*key(F.col("city"), F.col("state")), "region").groupBy("_city", "_state").agg(
        F.min("region").alias("region"))
    return (addresses.select("*", *key(F.col("city"), F.col("state")))
            .join(gz, ["_city", "_state"], "left").drop("_city", "_state"))


def json_fields(df: DataFrame, col: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The scalar attributes ``names`` of a JSON object text column, as string columns.

    ``json_tuple`` parses each text once for all names, inside whole-stage
    code; a missing key, a JSON null or malformed text gives a null.
    ``keep`` columns are carried along.
    """
    return df.select(*keep, F.json_tuple(F.col(col), *names).alias(*names))
