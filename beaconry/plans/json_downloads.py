"""Load the two downloads that each consist of a single large JSON document."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from beaconry.operators.relational import union_all
from beaconry.plans import catalog
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.warehouse import Warehouse
from beaconry.sources.downloads import read_geojson, read_weglide_json
from beaconry.sources.registries import weglide_records
from beaconry.storage.scratch import stage

_AREAS = (catalog.COUNTRIES, catalog.TIMEZONES)


def import_json_downloads(
    warehouse: Warehouse, devices_file: str, boundaries_file: str
) -> DataFrame:
    """Overwrite the WeGlide devices from a JSON array, and countries and time zones from GeoJSON.

    Both files are read in full first, so no table is modified if either is truncated. Return one audit row
    per input record: its ``source``, its position ``seq``, an ``is_loaded`` flag and the loaded values.
    """
    spark = warehouse.spark
    readers = {
        "devices": lambda: read_weglide_json(spark, devices_file),
        "boundaries": lambda: stage(read_geojson(spark, boundaries_file)),
    }
    records = run_jobs(spark, readers)
    devices = stage(weglide_records(records["devices"]))
    tables = {catalog.WEGLIDE: devices.drop("line_no")} | {
        area: area.build(records["boundaries"]) for area in _AREAS
    }
    run_jobs(
        spark,
        {table: partial(table.replace, warehouse, df) for table, df in tables.items()},
    )

    def build_audit(
        source: str, seq_col: str, loaded_df: DataFrame, *detail_cols: str
    ) -> DataFrame:
        audit_df = (
            records[source]
            .select(seq_col)
            .join(
                loaded_df.selectExpr(seq_col, "true AS taken", *detail_cols),
                seq_col,
                "left",
            )
        )
        return audit_df.selectExpr(
            f"'{source}' AS source",
            f"{seq_col} AS seq",
            "taken IS TRUE AS is_loaded",
            *detail_cols,
        )

    areas = union_all(warehouse.read(area) for area in _AREAS)
    return union_all(
        [
            build_audit(
                "devices", "line_no", devices, "address", "registration", "pilot"
            ),
            build_audit(
                "boundaries", "gid", areas, "layer", "code", "holes", "vertices"
            ),
        ]
    )
