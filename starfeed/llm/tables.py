"""Helpers shared by the corpus operators: stored intermediates, global running totals, set membership."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starfeed.session import new_work_folder


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work area and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """``df`` with ``before_<value>``: the sum of that column over all earlier rows in ``order``.

    Rows are range-partitioned, so no task sees more than its share; each task
    adds up its own rows, and only the totals of the partitions (one row each)
    are combined. The columns of ``values`` are longs without nulls.
    """
    fields = [StructField(f"before_{v}", LongType(), False) for v in values]
    schema = StructType(df.schema.fields + fields + [StructField("_part", IntegerType(), False)])

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = TaskContext.get().partitionId(), dict.fromkeys(values, 0)
        for batch in batches:
            arrays = list(batch.columns)
            for v in values:
                own = batch.column(v).to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.cumsum(own) + sums[v]
                arrays.append(pa.array(ends - own))
                sums[v] = int(ends[-1]) if len(ends) else sums[v]
            arrays.append(pa.array(np.full(batch.num_rows, part, dtype=np.int32)))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = store(in_order.mapInArrow(accumulate, schema), "running-totals")
    parts = local.groupBy("_part").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}")
                                      for v in values])
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, *[(F.col(f"before_{v}") + F.col(f"_off_{v}")).alias(f"before_{v}")
                                        for v in values])


class BlockedBloom:
    """A Bloom filter whose bits for one key all lie in one 64-bit word.

    It is built by a grouped OR of the keys' masks, so no task or driver holds
    the keys; its size is at most ``max_words`` words, whatever the number of
    keys. More keys than that suits only let more false positives pass.
    """

    BITS_PER_KEY_WORD = 4

    def __init__(self, hashes: DataFrame, max_words: int = 1 << 20):
        """``hashes``: one long column of key hashes."""
        column = F.col(hashes.columns[0])
        keys = hashes.count()
        self.words = min(max_words, 1 << max(10, (keys // self.BITS_PER_KEY_WORD).bit_length()))
        mask = F.lit(0).cast("long")
        for shift in (0, 6, 12, 18):
            bit = F.shiftright(column, shift).bitwiseAND(F.lit(63)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        word = F.shiftrightunsigned(column, 24).bitwiseAND(F.lit(self.words - 1))
        filled = (hashes.where(column.isNotNull()).groupBy(word.alias("word"))
                  .agg(F.bit_or(mask).alias("mask")).toPandas())
        table = np.zeros(self.words, dtype=np.int64)
        table[filled["word"].to_numpy(dtype=np.int64)] = filled["mask"].to_numpy(dtype=np.int64)
        self.table = hashes.sparkSession.sparkContext.broadcast(table)

    def may_hold(self, key_hash: Column) -> Column:
        """True for every key in the filter and for a few others; false for a null hash."""
        shared, last = self.table, self.words - 1

        @F.pandas_udf("boolean")
        def probe(hashes: pd.Series) -> pd.Series:
            h = hashes.to_numpy(dtype=np.int64)
            mask = np.zeros(len(h), dtype=np.int64)
            for shift in (0, 6, 12, 18):
                mask |= np.left_shift(np.int64(1), (h >> shift) & 63)
            held = shared.value[(h.view(np.uint64) >> np.uint64(24)).astype(np.int64) & last]
            return pd.Series((held & mask) == mask)

        return key_hash.isNotNull() & probe.asNondeterministic()(F.coalesce(key_hash, F.lit(0).cast("long")))


def hashed(values: Iterable[Column]) -> Column:
    return F.xxhash64(*values)
