"""Reading the warehouse's input tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.session import apply_job_settings

# The input tables a warehouse folder holds, one parquet dataset each.
TABLES = (
    "vehicle_track", "risk_events", "charge_sessions", "biz_changes",
    "vehicle_master", "owner_links", "app_users", "charge_stations",
    "charge_piles", "vehicle_models", "fault_codes", "region_tree",
    "vehicle_sys", "battery_pack", "supplier_info", "sim_card",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; column pruning and filters reach the parquet scan."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one root folder.

    Each table is opened once per instance: opening a large dataset lists its
    files and reads a footer, which a query touching the same table from
    several facts should pay only once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}
        apply_job_settings(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]
