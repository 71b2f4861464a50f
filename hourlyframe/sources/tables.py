"""Readers for the landed tables, each with a declared schema.

Declaring schemas skips inference and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The archive's variable groups in request order.  These names must equal
# the archive's variable names; the group_catalog table carries the same
# list and is what the jobs read at run time.
GROUPS = ("basic_weather", "solar_radiation", "soil")
GROUP_VARIABLES = {
    "basic_weather": (
        "temperature_2m", "apparent_temperature", "relative_humidity_2m",
        "dewpoint_2m", "precipitation", "rain", "snowfall", "wind_speed_10m",
        "wind_direction_10m", "pressure_msl", "surface_pressure", "cloud_cover",
        "cloud_cover_low", "cloud_cover_mid", "cloud_cover_high",
    ),
    "solar_radiation": ("shortwave_radiation", "direct_radiation", "diffuse_radiation"),
    "soil": ("soil_temperature_0cm", "soil_temperature_6cm", "soil_moisture_0_1cm"),
}

# Decoded hourly tables, one per group.
HOURLY_TABLES = {
    "basic_weather": "basic_hours",
    "solar_radiation": "solar_hours",
    "soil": "soil_hours",
}

REQUEST_DOCS_SCHEMA = "doc_id bigint, file_path string, landed_at timestamp, body string"
PAYLOADS_SCHEMA = (
    "call_id bigint, request_id bigint, group_name string, fetched_at timestamp, "
    "error string, body string"
)
CATALOG_SCHEMA = "group_pos int, group_name string, variables array<string>"


def hourly_schema(variables) -> str:
    cols = ["request_id bigint", "latitude double", "longitude double", "time timestamp_ntz"]
    cols += [f"{v} double" for v in variables]
    return ", ".join(cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_request_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_docs", REQUEST_DOCS_SCHEMA)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads", PAYLOADS_SCHEMA)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_catalog", CATALOG_SCHEMA)


def read_hourly(spark: SparkSession, root: str, group: str) -> DataFrame:
    return read_table(
        spark, root, HOURLY_TABLES[group], hourly_schema(GROUP_VARIABLES[group])
    )


@dataclass(frozen=True)
class Catalog:
    """The variable catalog as plan-time constants.

    The catalog is a fixed dimension of three groups; it decides output
    columns, so it is read once when a plan is built.
    """

    groups: tuple  # ((group_pos, group_name, (variables...)), ...) in group_pos order

    @property
    def names(self) -> list[str]:
        return [g for _, g, _ in self.groups]

    def variables(self, group: str) -> list[str]:
        for _, g, vs in self.groups:
            if g == group:
                return list(vs)
        raise KeyError(group)

    @property
    def all_variables(self) -> list[str]:
        return [v for _, _, vs in self.groups for v in vs]

    def group_of(self) -> dict[str, str]:
        return {v: g for _, g, vs in self.groups for v in vs}


def load_catalog(catalog_df: DataFrame) -> Catalog:
    """Read the catalog table, a row for each group, into plan-time constants."""
    rows = catalog_df.orderBy("group_pos").collect()
    return Catalog(tuple((r.group_pos, r.group_name, tuple(r.variables)) for r in rows))
