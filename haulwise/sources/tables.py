"""Declared schemas of the marketplace source tables and their readers.

Every table is read with its schema rather than an inferred one, so a
malformed file fails at the scan instead of silently changing types. Ids are
64-bit integers, money is integer cents and ``*_at`` columns are timestamps
without zone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("id", L), ("name", S), ("responsable_name", S), ("phone", S), ("qtd_trucks", I),
        ("client_status", I), ("analyst_success_id", L), ("analyst_assigned_at", TS),
        ("content_at", TS), ("telemetry_at", TS), ("created_at", TS)),
    "company_addresses": _schema(
        ("id", L), ("company_id", L), ("city", S), ("state", S), ("latitude", D), ("longitude", D)),
    "drivers": _schema(
        ("id", L), ("name", S), ("cpf", S), ("phone", S), ("birthday", DT), ("gender", S),
        ("marital_status", S), ("schooling", S), ("cnh_category", S), ("status", I),
        ("situation_enum", I), ("tier", S), ("score", D), ("experience_started_at", TS),
        ("experience_ended_at", TS), ("qualified_at", TS), ("created_at", TS)),
    "driver_addresses": _schema(
        ("driver_id", L), ("type", I), ("city", S), ("state", S), ("latitude", D), ("longitude", D)),
    "freights": _schema(
        ("id", L), ("company_id", L), ("driver_id", L), ("origin", L), ("vehicle_id", L),
        ("supply_id", L), ("load_id", L), ("type", I), ("status", I), ("reason", I), ("price", L),
        ("contract_days", D), ("day_of_week", S), ("description", S), ("created_at", TS),
        ("start_at", TS), ("end_at", TS)),
    "freight_histories": _schema(
        ("id", L), ("freight_id", L), ("key", S), ("old_value", S), ("new_value", S),
        ("created_at", TS), ("updated_at", TS)),
    "driver_freight_history": _schema(
        ("freight_id", L), ("driver_id", L), ("count_visit", I), ("candidate_at", TS),
        ("created_at", TS)),
    "reimbursements": _schema(
        ("id", L), ("freight_id", L), ("amount", L), ("status", I), ("type", S), ("reason", S),
        ("reason_description", S), ("description", S), ("created_at", TS), ("updated_at", TS),
        ("decided_at", TS)),
    "freights_payment_orders": _schema(
        ("freight_id", L), ("driver_id", L), ("amount", L), ("type", I), ("status", I),
        ("created_at", TS)),
    "freight_extra_days": _schema(
        ("freight_id", L), ("type", I), ("status", I), ("days", D), ("created_at", TS),
        ("decided_at", TS)),
    "vehicle_reviews": _schema(
        ("id", L), ("freight_id", L), ("driver_id", L), ("type", I), ("plate", S),
        ("latitude", D), ("longitude", D), ("updated_at", TS)),
    "ratings": _schema(
        ("freight_id", L), ("driver_id", L), ("company_id", L), ("rater", S), ("rating", I),
        ("created_at", TS)),
    "driver_contract_bonuses": _schema(("id", L), ("contract_id", L), ("price", L), ("created_at", TS), ("updated_at", TS)),
    "matching_attributes": _schema(("id", L), ("freight_id", L), ("driver_id", L), ("company_id", L), ("course", S),
                                   ("truck_model", S), ("truck_deleted_at", TS)),
    "freight_codes": _schema(("id", L), ("vehicle", S), ("vehicle_reference_id", L), ("trailer", S),
                             ("trailer_reference_id", L), ("load", S)),
    "company_driver_marks": _schema(("company_id", L), ("driver_id", L), ("mark", S), ("created_at", TS), ("deleted_at", TS)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the source tables under one folder.

    ``Tables(spark, base).freights`` reads once per accessor and caches the
    DataFrame object (not the data), so a plan that uses a table twice shares
    one scan node definition.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def conversations(self) -> DataFrame:
        return self.table("conversations")

    @cached_property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @cached_property
    def company_addresses(self) -> DataFrame:
        return self.table("company_addresses")

    @cached_property
    def bonuses(self) -> DataFrame:
        return self.table("driver_contract_bonuses")

    @cached_property
    def matching_attributes(self) -> DataFrame:
        return self.table("matching_attributes")

    @cached_property
    def freight_codes(self) -> DataFrame:
        return self.table("freight_codes")

    @cached_property
    def company_driver_marks(self) -> DataFrame:
        return self.table("company_driver_marks")

    @cached_property
    def drivers(self) -> DataFrame:
        return self.table("drivers")

    @cached_property
    def driver_addresses(self) -> DataFrame:
        return self.table("driver_addresses")

    @cached_property
    def freights(self) -> DataFrame:
        return self.table("freights")

    @cached_property
    def freight_histories(self) -> DataFrame:
        return self.table("freight_histories")

    @cached_property
    def driver_freight_history(self) -> DataFrame:
        return self.table("driver_freight_history")

    @cached_property
    def reimbursements(self) -> DataFrame:
        return self.table("reimbursements")

    @cached_property
    def payment_orders(self) -> DataFrame:
        return self.table("freights_payment_orders")

    @cached_property
    def extra_days(self) -> DataFrame:
        return self.table("freight_extra_days")

    @cached_property
    def vehicle_reviews(self) -> DataFrame:
        return self.table("vehicle_reviews")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")
