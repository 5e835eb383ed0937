"""Reports on data quality issues for sheet owners to fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from sheetlake.functions.keys import raw_row_hash
from sheetlake.functions.numbers import MINUS_BEFORE_DIGITS, ratio
from sheetlake.functions.text import trimmed
from sheetlake.operators.projections import with_column_groups
from sheetlake.operators.relational import lookup_join, running_totals, top_per_key
from sheetlake.operators.silver import parsed_rates
from sheetlake.operators.validation import (
    CHECKED_COLUMNS,
    error_rows,
    has_outcome,
    in_mask,
)
from sheetlake.schemas import (
    AMOUNT_TYPE,
    CLICK_RATE_COLUMN_MAP,
    NUMBER_COLUMNS,
    VIEW_RATE_COLUMN_MAP,
)
from sheetlake.sources.scratch import materialize

# Matches a dot that cannot be a thousands separator: not followed by exactly three digits, or after the decimal comma.
_DECIMAL_DOT = r"(?s)\A(?=[^0-9]*+[0-9])(?:[^,]*+,[^.]*+\.|.*?\.(?![0-9]{3}(?![0-9])))"


def number_column_profile(valid_rows: DataFrame) -> DataFrame:
    """Profile numeric columns per tab: zeros, fractional values (which rounding would alter) and the maximum."""
    unpivoted = valid_rows.unpivot(
        "sheet_name", list(NUMBER_COLUMNS), "column_name", "value"
    )
    n_fractional = count_if(col("value") != floor("value").cast(AMOUNT_TYPE))
    return unpivoted.groupBy("sheet_name", "column_name").agg(
        count("*").alias("n_values"),
        count_if(col("value") == 0).alias("n_zero"),
        n_fractional.alias("n_fractional"),
        (n_fractional == 0).alias("all_integral"),
        F.max("value").alias("max_value"),
    )


def duplicate_rows(valid_rows: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication, each paired with the retained row.

    `figures_differ` flags duplicates that differ from the retained row in a metric not covered by the hash.
    """
    metrics = struct(
        "pesanan_sku",
        "biaya_per_pesanan",
        "pendapatan_kotor",
        "jumlah_klik_iklan_produk",
    )
    hashed = materialize(
        valid_rows.select(
            raw_row_hash().alias("row_hash_raw"),
            "row_id",
            "sheet_name",
            metrics.alias("figures"),
        ),
        "row-hashes",
    )
    groups = hashed.groupBy("row_hash_raw").agg(
        count("*").alias("n_rows"),
        F.min(struct("row_id", "sheet_name", "figures")).alias("kept"),
    )
    duplicates = lookup_join(
        hashed, groups.filter("n_rows > 1"), ["row_hash_raw"], "inner"
    ).filter("row_id != kept.row_id")
    return duplicates.selectExpr(
        "row_id",
        "sheet_name",
        "kept.row_id AS kept_row_id",
        "kept.sheet_name AS kept_sheet_name",
        "figures != kept.figures AS figures_differ",
    )


def tab_quality(classified_rows: DataFrame) -> DataFrame:
    """Rank tabs by error rate and report each tab's most frequently corrupt column."""
    outcome_counts = classified_rows.groupBy(
        "sheet_name", "source_id", "outcome", "corrupt_mask"
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # The minimum (negated count, name) struct gives the column with the most errors, breaking ties by name.
    worst_column = least(
        *(
            struct(
                (
                    -count_rows_where(
                        has_outcome("error") & in_mask("corrupt_mask", name)
                    )
                ).alias("negated_cells"),
                lit(name).alias("name"),
            )
            for name in CHECKED_COLUMNS
        )
    )
    outcomes = ("valid", "error", "blank", "no_key")
    tab_counts = outcome_counts.groupBy("sheet_name", "source_id").agg(
        *(
            count_rows_where(has_outcome(outcome)).alias(f"n_{outcome}")
            for outcome in outcomes
        ),
        worst_column.alias("worst"),
    )
    quality_columns = {
        "error_rate": ratio("n_error", col("n_valid") + col("n_error")),
        "worst_column": when(col("worst.negated_cells") < 0, col("worst.name")),
    }
    tabs = materialize(
        tab_counts.withColumns(quality_columns).drop("worst"), "tab-quality"
    )

    rate_counts = (
        tabs.filter(col("error_rate").isNotNull()).groupBy("error_rate").count()
    )
    ranks = running_totals(rate_counts, [], [desc("error_rate")], at_least=col("count"))
    return lookup_join(
        tabs,
        ranks.selectExpr("error_rate", "at_least - count + 1 AS error_rank"),
        ["error_rate"],
    )


def silent_misreads(classified_rows: DataFrame) -> DataFrame:
    """Count cells that pass validation but are parsed incorrectly, by tab, column and error kind.

    'sign_lost' is a negative number parsed as positive, 'dot_decimal' a decimal point parsed as a thousands
    separator, 'comma_dropped' an ROI that loses its decimal comma, and 'rate_lost' a rate parsed as null.
    """
    number_checks = {
        name: when(col(name).rlike(MINUS_BEFORE_DIGITS), "sign_lost").when(
            col(name).rlike(_DECIMAL_DOT), "dot_decimal"
        )
        for name in NUMBER_COLUMNS
    }
    rates = parsed_rates()
    rate_checks = {
        "roi": when(
            col("roi").contains(",") & rates["roi"].isNotNull(), "comma_dropped"
        )
    }
    for name, rate_name in (CLICK_RATE_COLUMN_MAP | VIEW_RATE_COLUMN_MAP).items():
        rate_checks[name] = when(
            rates[rate_name].isNull() & col(name).rlike("[0-9]"), "rate_lost"
        )

    return (
        with_column_groups(
            classified_rows.filter(has_outcome("valid")), number_checks, rate_checks
        )
        .unpivot(
            ["row_id", "sheet_name"],
            [*number_checks, *rate_checks],
            "column_name",
            "kind",
        )
        .filter(col("kind").isNotNull())
        .groupBy("sheet_name", "column_name", "kind")
        .agg(count("*").alias("n_cells"), F.min("row_id").alias("first_row_id"))
    )


def frequent_bad_values(corrupt_cells: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the invalid values that make up at least `min_share` of all corrupt cells. Counts are exact."""
    value_counts = corrupt_cells.groupBy(trimmed("cell").alias("cell")).agg(
        count("*").alias("est_cells")
    )
    value_counts = materialize(value_counts, "bad-values")
    n_corrupt = value_counts.agg(F.sum("est_cells")).scalar()
    return value_counts.withColumn("n_corrupt", n_corrupt).filter(
        col("est_cells") >= min_share * col("n_corrupt")
    )


def review_sample(
    classified_rows: DataFrame, rows_per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample error rows uniformly per tab and error reason. Ordering by a hash makes the sample deterministic."""
    group_keys = ("sheet_name", "error_reason")
    errors = materialize(
        error_rows(classified_rows).select(*group_keys, "row_id", "tanggal", "biaya"),
        "bad-rows",
    )
    sample = top_per_key(
        errors,
        group_keys,
        [xxhash64(lit(seed), "row_id"), "row_id"],
        rows_per_group,
        "draw",
    )
    counts = errors.groupBy(*group_keys).agg(count("*").alias("group_rows"))
    return sample.join(counts, list(group_keys)).select(
        *group_keys, "draw", "group_rows", "row_id", "tanggal", "biaya"
    )
