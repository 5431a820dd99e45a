"""Spark SQL access to a warehouse for dashboards and analysts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from beaconry.functions import geo, labels, text
from beaconry.plans import catalog
from beaconry.plans.warehouse import Warehouse

_POINT_PAIR_PARAMS = "lon1 double, lat1 double, lon2 double, lat2 double"
_FROM = geo.Point("lon1", "lat1")
_TO = geo.Point("lon2", "lat2")

FUNCTIONS = {
    "bucket_start(ts timestamp, width interval day to second)": (
        "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), bigint(width)))"
    ),
    "flag(iso2 string)": labels.flag("iso2"),
    "hex_address(address bigint)": text.hex_address("address"),
    "address_from_hex(digits string)": text.address_from_hex("digits"),
    "address_type_name(code int)": labels.address_type_name("code"),
    "aircraft_type_name(code int)": labels.aircraft_type_name("code"),
    "compass_point(azimuth double)": geo.compass_point("azimuth"),
    f"sphere_distance({_POINT_PAIR_PARAMS})": geo.sphere_distance(_FROM, _TO),
    f"plane_azimuth({_POINT_PAIR_PARAMS})": geo.plane_azimuth(_FROM, _TO),
}


def register_functions(spark: SparkSession) -> None:
    """Register the scalar SQL functions. Spark inlines them, so they add no overhead over built-in functions."""
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each stored table as a temporary view of the same name."""
    for name in warehouse.table_names():
        df = (
            warehouse.read(catalog.TABLES[name])
            if name in catalog.TABLES
            else warehouse.table(name).read()
        )
        df.createOrReplaceTempView(name)
