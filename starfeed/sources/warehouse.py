"""Read warehouse extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starfeed.sources.schemas import PAYLOAD_SCHEMA, WAREHOUSE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract under ``base_dir`` with its declared schema."""
    if name == "post_payloads":
        schema = PAYLOAD_SCHEMA
    else:
        schema = WAREHOUSE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


@dataclass
class Warehouse:
    """Lazily opened extracts of one warehouse folder, by table name."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in WAREHOUSE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
