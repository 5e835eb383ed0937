"""Joins, deduplication and running totals that stay parallel on skewed keys."""

from collections.abc import Iterable, Sequence
from decimal import localcontext
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    ifnull,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType

from sheetlake.functions.numbers import totals_of
from sheetlake.operators.projections import with_columns_evaluated_once
from sheetlake.schemas import AMOUNT_TYPE
from sheetlake.sources.scratch import materialize

# A Bloom filter has at most 2 ** _SLOT_BITS rows of two longs (32 MB), regardless of the number of keys.
_SLOT_BITS = 21
_BITS_PER_KEY = 3
_KEYS_PER_SLOT = 4


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with few rows per key, using null-safe equality.

    There is no broadcast hint, because every table here grows with the number of shops. Spark broadcasts
    `table` while its size is under `spark.sql.autoBroadcastJoinThreshold`. Above that it shuffles, and
    adaptive query execution splits a skewed key across tasks. It does so only if both sides come directly
    from a shuffle, which a table just aggregated by the join key would not. Null-safe equality hashes the
    keys differently and so guarantees that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(
        table.withColumnsRenamed(key_aliases), all_of(conditions), how
    ).drop(*key_aliases.values())


def prefilter_by_hash(
    rows: DataFrame,
    keys_df: DataFrame,
    hash_column: str,
    how: str = "left_semi",
    n_keys: int | None = None,
) -> DataFrame:
    """Keep rows whose 64-bit hash may be in `keys_df`, or with "left_anti", those whose hash definitely is not.

    The keys may be too large to broadcast, but their Bloom filter never is, so the rows are not shuffled.
    The false positive rate rises beyond roughly ten million keys. If `n_keys` is given, the filter is no
    larger than needed for a 1% false positive rate.
    """
    hash_value = col(hash_column)
    slot_bits = (
        _SLOT_BITS
        if n_keys is None
        else min(_SLOT_BITS, (n_keys // _KEYS_PER_SLOT + 1).bit_length())
    )
    slot = shiftrightunsigned(hash_value, 64 - slot_bits)
    bit_positions = (
        shiftrightunsigned(hash_value, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom_filter),
        (slot == col("_slot")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


class CandidateKeys:
    """An approximate key set, built from a materialized `key_hash` column of the keys' `xxhash64` values.

    `among` and `outside` split rows without a shuffle, and all rows of a key end up on the same side.
    `among` can include false positives, so any logic applied to its result must be correct for any key.
    """

    def __init__(self, hashes: DataFrame):
        self.hashes = hashes
        self.n_keys = hashes.count()

    def among(self, rows: DataFrame, key: Column) -> DataFrame:
        return self._screened(rows, key, "left_semi") if self.n_keys else rows.limit(0)

    def outside(self, rows: DataFrame, key: Column) -> DataFrame:
        return self._screened(rows, key, "left_anti") if self.n_keys else rows

    def _screened(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        hashed_df = with_columns_evaluated_once(rows, key_hash=xxhash64(key))
        return prefilter_by_hash(
            hashed_df, self.hashes, "key_hash", how, self.n_keys
        ).drop("key_hash")


def key_hashes(rows: DataFrame, key: Column) -> DataFrame:
    return rows.select(xxhash64(key).alias("key_hash"))


def find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the hashes that occur more than once in the output of `key_hashes`."""
    return (
        hashes.groupBy("key_hash").count().filter(col("count") > 1).select("key_hash")
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with the row number in the column named by `rank`.

    Spark applies a row number limit both before and after the shuffle, so each task shuffles at most
    `limit` rows per key, regardless of skew.
    """
    ranked_df = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. `dropDuplicates` would keep an arbitrary one."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add the running sum of each value within its key, or over all rows if there are no keys.

    `order_by` must have no ties within a key. A plain window would sort a whole key in one task. Instead,
    the rows are range-partitioned evenly, each partition is summed independently, and the subtotals of
    the preceding partitions are added as an offset.
    """
    partitioned_df = rows.withColumns(values).repartitionByRange(*keys, *order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    partition_keys = [*keys, "_slice"]
    subtotals = partitioned_df.groupBy(*partition_keys).agg(*totals_of(*values))

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned_df.withColumns(
        {name: F.sum(name).over(running_window) for name in values}
    )
    if keys:
        partial_sums = lookup_join(
            partial_sums,
            _partition_offsets_per_key(subtotals, keys, list(values)),
            partition_keys,
        )
    else:
        partial_sums = partial_sums.withColumn(
            "_carried", _global_partition_offsets(subtotals, list(values))
        )
    totals = {
        name: _add_partition_offset(name, partial_sums.schema[name].dataType)
        for name in values
    }
    return partial_sums.withColumns(totals).drop("_slice", "_carried")


def _add_partition_offset(name: str, data_type: DataType) -> Column:
    """Add the partition offset to a partial sum.

    Decimal precision is reduced by one first, because Spark loses a digit of scale at maximum precision.
    """
    if isinstance(data_type, DecimalType):
        data_type = DecimalType(data_type.precision - 1, data_type.scale)
    return col(name).cast(data_type) + col("_carried")[name].cast(data_type)


def _partition_offsets_per_key(
    subtotals: DataFrame, keys: Sequence[str], value_columns: list[str]
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(
            ifnull(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in value_columns
        )
    )
    return subtotals.select(*keys, "_slice", offsets.alias("_carried"))


def _global_partition_offsets(subtotals: DataFrame, value_columns: list[str]) -> Column:
    """Build the offsets as literals. Without keys there is one subtotal per shuffle partition, few enough to collect."""
    by_partition = {row["_slice"]: row for row in subtotals.collect()}

    def build_offset(name: str) -> Column:
        partition_sums = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(max(by_partition, default=0))
        )
        with localcontext(prec=AMOUNT_TYPE.precision):
            offsets = lit(list(accumulate(partition_sums, initial=0)))
        return offsets.cast(ArrayType(subtotals.schema[name].dataType))[col("_slice")]

    return struct(*(build_offset(name).alias(name) for name in value_columns))
