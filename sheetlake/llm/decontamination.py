"""Detect benchmark contamination in training documents, allowing for word substitutions.

Exact n-gram matching misses a passage if a single word differs. A spaced seed hashes only the words at the
1-positions of a mask, and a small set of masks guarantees a seed match wherever the substitutions fall
(Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005). Both sides are joined on the seed, and
the words around each hit are then compared. Only built-in expressions are used, and only hits are shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_distinct,
    explode,
    get,
    instr,
    least,
    length,
    lit,
    lower,
    replace,
    rtrim,
    size,
    struct,
    substring,
    when,
)

from sheetlake.llm.screening import KEY, select_with_key, exclude_documents
from sheetlake.llm.words import extract_spaced_seeds, extract_words
from sheetlake.operators.relational import lookup_join, prefilter_by_hash
from sheetlake.sources.scratch import materialize

LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `window` consecutive words must match with at most `substitutions` mismatches.

    Raises `ValueError` if the masks could miss such an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self) -> None:
        mask_placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(
                    f"No mask survives substitutions at {substituted} in {self.window} words."
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per alignment at which a benchmark item (`item_id`, `text`) overlaps a document.

    Output columns are the document's `KEY`, `item_id`, the overlap's `start_word` and `end_word` in the
    document, and `item_start_word`. Words are runs of letters and digits, compared case-insensitively. An item
    shorter than the required number of matching words must appear in full. An item shorter than every
    contiguous mask is ignored, as it is too common to indicate contamination.

    Null and empty texts never match, and long texts are not truncated. Null ids are reported as null.
    Duplicate rows on either side count once, and all items that match the same passage are reported. An
    empty input on either side returns no rows. Other columns are ignored.
    """
    windows = _find_matching_windows(docs, _item_seeds(benchmark, config), config)
    shift = (col("position") - col("item_position")).alias("shift")
    overlaps = windows.groupBy(*KEY, "item_id", shift).agg(
        F.min("start").alias("start_word"), F.max("end").alias("end_word")
    )
    return overlaps.withColumn(
        "item_start_word", col("start_word") - col("shift")
    ).drop("shift")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `first_item` and `longest_overlap` (in words) per input row.

    Clean documents have zero counts and a null `first_item`. See `find_overlaps` for the matching rules.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, config)
        .groupBy(*KEY)
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.min("item_id").alias("first_item"),
            F.max(col("end_word") - col("start_word"))
            .cast("bigint")
            .alias("longest_overlap"),
        )
    )
    flagged = lookup_join(select_with_key(docs), overlap_stats, KEY).fillna(
        0, ["n_items", "longest_overlap"]
    )
    return flagged.selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "first_item",
        "longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by `find_overlaps`, preserving all input columns regardless of their names.

    Item ids are not needed here, so passages shared by multiple items are deduplicated and compared once.
    """
    passages = (
        _item_seeds(benchmark, config).drop("item_id", "item_position").distinct()
    )
    contaminated = (
        _find_matching_windows(docs, passages, config).select(*KEY).distinct()
    )
    return exclude_documents(docs, materialize(contaminated, "contaminated"))


def _words() -> Column:
    return extract_words(lower("text"), LETTERS_AND_DIGITS).alias("words")


def _item_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each benchmark `seed` with its position, context (`item`) and required match count (`needed`)."""
    seeds = extract_spaced_seeds(
        benchmark.select("item_id", _words()).distinct(), config.masks
    ).filter("seed IS NOT NULL")
    return seeds.select(
        "seed",
        "item_id",
        col("position").alias("item_position"),
        _seed_context(config).alias("item"),
        least(size("words"), lit(config.window - config.substitutions)).alias("needed"),
    )


def _seed_context(config: OverlapConfig) -> Column:
    """Return the words of all windows that can contain a seed, left-padded with nulls to put it at index `reach`."""
    position = col("position")
    n_preceding = least(position, lit(config.reach))
    context = F.slice("words", position - n_preceding + 1, n_preceding + config.window)
    return concat(
        array_repeat(lit(None).cast("string"), config.reach - n_preceding), context
    )


def _find_matching_windows(
    docs: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return windows around seed hits with enough matching words, with the match's `start` and `end` in the document.

    Each hit is checked against every occurrence of its seed in the benchmark. The check avoids higher-order
    functions, so the pairs stream through whole-stage codegen and are never materialized.
    """
    item_seeds = materialize(item_seeds, "benchmark-seeds")
    doc_seeds = prefilter_by_hash(
        extract_spaced_seeds(select_with_key(docs, _words()), config.masks),
        item_seeds,
        "seed",
    )
    hits = doc_seeds.select(
        *KEY, "seed", "position", _seed_context(config).alias("doc")
    ).join(item_seeds, "seed")
    compared = hits.withColumn("agreement", _match_mask(config)).drop("doc", "item")
    windows = compared.withColumn("offset", explode(lit(list(range(config.reach + 1)))))
    window_mask = substring("agreement", col("offset") + 1, lit(config.window))
    window_start = col("position") - config.reach + col("offset")
    bounds = {
        "start": window_start + instr(window_mask, "=") - 1,
        "end": window_start + length(rtrim(window_mask)),
    }
    return windows.filter(
        length(replace(window_mask, lit(" "))) >= col("needed")
    ).withColumns(bounds)


def _match_mask(config: OverlapConfig) -> Column:
    """Build a per-word mask starting `reach` words before a hit: "=" where the texts match, otherwise a space."""
    word_matches = (
        get("doc", i) == get("item", i) for i in range(config.reach + config.window)
    )
    return concat(*(when(is_match, "=").otherwise(" ") for is_match in word_matches))
