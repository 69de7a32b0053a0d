"""Keep daily totals of the fact tables up to date while new and late lines arrive.

Each micro-batch adds up its own lines per date and publishes these partial sums.
The total of a date is the sum over its partial sums, so lines already counted
are not read again, and dates without new lines are neither read nor written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfeed.functions import dates as D
from starfeed.session import new_work_folder
from starfeed.sources.folders import exists, publish
from starfeed.sources.schemas import WAREHOUSE_SCHEMAS
from starfeed.streaming.ingest import landed_table_path

PARTIAL_COLUMNS = "TotalDate date, LineCount bigint, TotalAmount decimal(38,4)"
LEVELS = {"year": ["CalendarYear"], "quarter": ["CalendarYear", "CalendarQuarter"],
          "month": ["CalendarYear", "CalendarQuarter", "MonthNumberOfYear"]}


@dataclass(frozen=True)
class DailyTotal:
    """A fact table with the date key and the amount of its lines."""

    table: str
    date_key: str
    amount: str


TOTALS = (DailyTotal("fact_internet_sales", "OrderDateKey", "SalesAmount"), DailyTotal("fact_finance", "DateKey", "Amount"))


class DailyTotals:
    """The partial sums of several fact tables, kept under ``location``."""

    def __init__(self, spark: SparkSession, location: str, totals: tuple[DailyTotal, ...] = TOTALS):
        self.spark, self.root, self.totals = spark, location.rstrip("/"), totals

    def start(self, total: DailyTotal, lines: DataFrame, **trigger) -> StreamingQuery:
        """Take in a stream of lines of one table. A restart goes on where the last query stopped,
        and a batch that is delivered again counts once."""
        folder = f"{self.root}/partial/table_name={total.table}"

        def add(batch: DataFrame, batch_id: int) -> None:
            if exists(self.spark, f"{folder}/batch={batch_id}"):
                return
            staged = f"{self.root}/_staging/{uuid.uuid4().hex}"
            (batch.where(D.valid_key(total.date_key)).groupBy(D.key_date(total.date_key).alias("TotalDate"))
             .agg(F.count(F.lit(1)).alias("LineCount"), F.sum(total.amount).cast("decimal(38,4)").alias("TotalAmount"))
             .write.parquet(staged))
            publish(self.spark, staged, f"{folder}/batch={batch_id}")

        return (lines.select(total.date_key, total.amount).writeStream.foreachBatch(add)
                .option("checkpointLocation", f"{self.root}/_checkpoints/{total.table}").trigger(**trigger).start())

    def take_in(self, base_dir: str, max_files_per_trigger: int = 1000) -> "DailyTotals":
        """Take in all lines that have been added to the fact tables in ``base_dir`` since the last time."""
        queries = []
        for total in self.totals:
            lines = (self.spark.readStream.schema(WAREHOUSE_SCHEMAS[total.table]).option("recursiveFileLookup", "true")
                     .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landed_table_path(base_dir, total.table)))
            queries.append(self.start(total, lines, availableNow=True))
        for query in queries:
            query.awaitTermination()
        return self

    def daily(self) -> DataFrame:
        """One row per table and date with lines: table_name, TotalDate, LineCount, TotalAmount."""
        partial = (self.spark.read.schema(f"{PARTIAL_COLUMNS}, table_name string, batch bigint")
                   .parquet(f"{self.root}/partial"))
        return partial.groupBy("table_name", "TotalDate").agg(
            F.sum("LineCount").alias("LineCount"), F.sum("TotalAmount").cast("decimal(29,4)").alias("TotalAmount"))

    def by(self, level: str, table: str) -> DataFrame:
        """Totals of ``table`` per year, quarter or month, from the daily ones alone."""
        parts: dict[str, Column] = D.calendar_columns("TotalDate")
        keys = LEVELS[level]
        return (self.daily().where(F.col("table_name") == table).groupBy(*[parts[k].alias(k) for k in keys])
                .agg(F.sum("LineCount").alias("LineCount"), F.sum("TotalAmount").cast("decimal(29,4)").alias("TotalAmount"))
                .orderBy(*keys))


def daily_totals_refresh(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Bring the totals under ``location`` up to date with the fact tables; returns them."""
    return DailyTotals(spark, location or new_work_folder(spark, "daily-totals")).take_in(base_dir).daily()


DAILY_TOTALS_SQL = """
WITH lines AS (
  SELECT 'fact_internet_sales' AS table_name, OrderDateKey AS k, SalesAmount AS amount FROM fact_internet_sales
  UNION ALL SELECT 'fact_finance', DateKey, Amount FROM fact_finance),
dated AS (SELECT *, CAST(try_strptime(CAST(k AS VARCHAR), '%Y%m%d') AS DATE) AS TotalDate FROM lines)
SELECT table_name, TotalDate, COUNT(*) AS LineCount, CAST(SUM(amount) AS DECIMAL(29,4)) AS TotalAmount
FROM dated WHERE TotalDate BETWEEN DATE '2021-01-01' AND DATE '2025-12-31' GROUP BY 1, 2
"""
