"""Row counts for the outputs of batch runs and streams."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from sheetlake.functions.dates import day_of, parse_timestamp
from sheetlake.operators.validation import day_label
from sheetlake.operators.watermarks import record_date, watermark_state
from sheetlake.plans.lake import Lake
from sheetlake.runs import Run


def _tag_output_rows(
    output: str, df: DataFrame, owner: str = "source_id", day: Column | None = None
) -> DataFrame:
    return df.select(
        lit(output).alias("output"),
        col(owner).alias("owner"),
        lit(day).cast("date").alias("day"),
    )


def output_counts(lake: Lake) -> DataFrame:
    """Return the row count and latest date per output and owner (the shop for silver, otherwise the source)."""
    tagged = [
        _tag_output_rows("quarantine", lake.quarantine.read()),
        _tag_output_rows("manifest", lake.manifest.read()),
        _tag_output_rows("fixes", lake.fixes.read()),
        _tag_output_rows("watermarks", lake.watermarks.read(), day=record_date()),
        _tag_output_rows("bronze", lake.bronze.read(), day=col("tanggal")),
        _tag_output_rows("silver", lake.silver.read(), "toko", col("tanggal")),
    ]
    combined = reduce(DataFrame.union, tagged)
    return combined.groupBy("output", "owner").agg(
        count("*").alias("n_rows"), F.max("day").alias("last_date")
    )


def run_counts(
    lake: Lake, run: Run, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return a run's output counts and the current state for each `source_id` in `sources`."""
    outputs = {
        "loaded_rows": lake.loads.read(run),
        "quarantined_rows": lake.quarantine.read(run),
        "resolved_entries": lake.fixes.read(run),
        "open_entries": lake.manifest.read(),
    }
    tagged = [_tag_output_rows(output, df) for output, df in outputs.items()]
    state = watermark_state(lake.watermarks.read(), registry)
    tagged += [
        _tag_output_rows("watermarks", state, day=col("last_processed_date")),
        _tag_output_rows("wanted", sources),
    ]
    combined = reduce(DataFrame.union, tagged)
    per_source = combined.groupBy(
        lit(run.key).alias("run_key"), col("owner").alias("source_id")
    ).agg(
        *(
            count_if(col("output") == output).alias(output)
            for output in (*outputs, "wanted")
        ),
        F.max("day").alias("last_processed_date"),
    )
    return per_source.filter("wanted > 0").drop("wanted")


def tab_report(lake: Lake, run: Run, tabs: DataFrame) -> DataFrame:
    """Add a run's quarantined, loaded and silver row counts and the first invalid row number to each tab."""
    quarantined = lake.quarantine.read(run).groupBy("sheet_name")
    quarantined = quarantined.agg(
        count("*").alias("quarantined_rows"), F.min("row_no").alias("first_bad_row")
    )
    batch, silver = lake.loads.read(run), lake.silver
    merged = silver.read_periods(silver.periods_of(batch)).filter(
        col("run_id") == run.id
    )
    loaded = (
        batch.join(
            merged.selectExpr("row_hash_raw", "true AS in_silver").distinct(),
            "row_hash_raw",
            "left",
        )
        .groupBy("sheet_name")
        .agg(count("*").alias("loaded_rows"), count("in_silver").alias("silver_rows"))
    )
    report = tabs.join(quarantined, "sheet_name", "left").join(
        loaded, "sheet_name", "left"
    )
    return report.fillna(0, ["quarantined_rows", "loaded_rows", "silver_rows"])


def validated_per_day(valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count cleaned valid rows and quarantined rows per tab and report date."""

    def tag_validity(df: DataFrame, day: Column, is_valid: bool) -> DataFrame:
        report_date = day_label(day).alias("report_date")
        return df.select(
            "sheet_name", "source_id", report_date, lit(is_valid).alias("valid")
        )

    parsed_date = parse_timestamp(col("tanggal")).cast("date")
    combined = tag_validity(valid, day_of("tanggal"), True).union(
        tag_validity(quarantined, parsed_date, False)
    )
    return combined.groupBy("sheet_name", "source_id", "report_date").agg(
        count_if("valid").alias("n_valid"), count_if(~col("valid")).alias("n_error")
    )
