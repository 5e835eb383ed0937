"""Detect license names and notices in text using diagonal voting.

Each word k-gram in a document is joined to its occurrences in the templates. Hits from the same match share a
diagonal: document position minus template position. An insertion or deletion shifts later hits to an adjacent
diagonal, so nearby diagonals are merged. Spans with enough votes are then verified against the document text.
Only built-in expressions are used, and only hits and the texts containing them are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    col,
    collect_list,
    count_distinct,
    count_if,
    decode,
    exists,
    floor,
    get,
    greatest,
    ifnull,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from sheetlake.llm.arrays import between, indexes, let
from sheetlake.llm.license_templates import TEMPLATES, Template
from sheetlake.llm.screening import KEY, join_document_columns, select_with_key
from sheetlake.llm.words import lower_ascii, extract_spaced_seeds, extract_words
from sheetlake.operators.relational import first_per_key, lookup_join, prefilter_by_hash
from sheetlake.sources.scratch import materialize

# Excludes ASCII controls, spaces and punctuation. Java regex uses a lookup table for listed characters, but not ranges.
WORD = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)

# Verification encodes each template word as one character, which must be below the UTF-16 surrogate range.
_MAX_TEMPLATE_WORDS = 0xD7FF


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_edit_percent: int = 20,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `licenses`, an array of (start_word, end_word, template_no, label, score).

    A span matches a template if their word-level edit distance is at most `max_edit_percent` of the template
    length, so short names must match exactly. The score is 1 - edit distance / template length. ASCII case and
    punctuation are ignored. Related notices differ by only a few words, so a fuzzy match is dropped if it
    overlaps a better one. Exact matches and ties are all kept.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts have zero
    words, and long texts are not truncated. An empty input returns no rows. Other columns are ignored.
    """
    lengths = [len(re.findall(WORD, template.text)) for template in templates]
    if not lengths or min(lengths) < 1 or max(lengths) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Give at least one template, each of 1 to {_MAX_TEMPLATE_WORDS} words."
        )
    if not 0 <= gram_words * max_edit_percent < 100:
        raise ValueError(
            f"With {max_edit_percent}% of edits, no run of {gram_words} words need stay whole."
        )
    gram_sizes = sorted({min(gram_words, length) for length in lengths})
    templates_df = _template_table(
        docs.sparkSession, templates, gram_words, max_edit_percent
    )

    spans = _merge_diagonals(_count_diagonal_hits(docs, templates_df, gram_sizes)).join(
        templates_df.drop("max_edits", "min_votes"), "template_no"
    )
    span = struct(
        "start_word", "end_word", "template_no", "label", "words", "max_edits"
    )
    candidates = materialize(
        spans.groupBy(*KEY).agg(collect_list(span).alias("spans")), "license-candidates"
    )
    texts = first_per_key(
        join_document_columns(docs, candidates, "text"), KEY, ["row_hash"]
    )
    matches = texts.select(
        *KEY, let(let(_words(), _verify_spans), _resolve_overlaps).alias("licenses")
    )

    word_counts = select_with_key(
        docs, F.size(extract_words(col("text"), WORD)).cast("bigint").alias("n_words")
    )
    return lookup_join(word_counts, matches, KEY).select(
        "doc_id", "n_words", ifnull("licenses", array()).alias("licenses")
    )


def _words() -> Column:
    return extract_words(lower_ascii(col("text")), WORD)


def _template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    gram_words: int,
    max_edit_percent: int,
) -> DataFrame:
    """Build the template lookup table. An edit breaks at most k k-grams, which gives the lower bound `min_votes`."""
    rows = array(
        *(
            struct(lit(label).alias("label"), lit(text).alias("text"))
            for label, text in templates
        )
    )
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(rows).alias("template_no", "template")
    )
    tokenized = templates_df.select("template_no", "template.*").select(
        "template_no", "label", _words().alias("words")
    )
    length = F.size("words")
    gram_size = least(length, lit(gram_words))
    max_edits = floor(length * max_edit_percent / 100).cast("int")
    min_votes = greatest(length - gram_size + 1 - gram_size * max_edits, lit(1))
    limits = {"gram_size": gram_size, "max_edits": max_edits, "min_votes": min_votes}
    return materialize(tokenized.withColumns(limits), "license-templates")


def _count_diagonal_hits(
    docs: DataFrame, templates_df: DataFrame, gram_sizes: list[int]
) -> DataFrame:
    """Return the hit count and the first and last hit positions per document, template and diagonal."""
    masks = ["1" * size for size in gram_sizes]
    matches_gram_size = lit(gram_sizes)[col("mask_no")] == col("gram_size")
    template_grams = (
        extract_spaced_seeds(templates_df, masks)
        .filter(matches_gram_size & col("seed").isNotNull())
        .selectExpr(
            "seed",
            "position AS place",
            "template_no",
            "size(words) AS length",
            "max_edits",
            "min_votes",
        )
    )
    doc_grams = prefilter_by_hash(
        extract_spaced_seeds(select_with_key(docs, _words().alias("words")), masks),
        template_grams,
        "seed",
    )
    hits = doc_grams.select(*KEY, "position", "seed").join(template_grams, "seed")
    diagonal = (col("position") - col("place")).alias("diagonal")
    return hits.groupBy(
        *KEY, "template_no", "length", "max_edits", "min_votes", diagonal
    ).agg(
        count_distinct("position").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge diagonals at most `max_edits` apart into candidate spans, inferring bounds from the outermost hits."""
    window = Window.partitionBy(*KEY, "template_no").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    banded = votes.withColumn("is_apart", starts_new_band).withColumn(
        "band", count_if("is_apart").over(window)
    )
    start_diagonal = min_by("diagonal", struct("first", -col("votes"), "diagonal"))
    end_diagonal = max_by("diagonal", struct("last", "votes", "diagonal"))
    bands = banded.groupBy(
        *KEY, "template_no", "length", "max_edits", "min_votes", "band"
    ).agg(
        F.sum("votes").alias("votes"),
        greatest(start_diagonal, lit(0)).alias("start_word"),
        (end_diagonal + col("length")).alias("end_word"),
    )
    return bands.filter("votes >= min_votes")


def _verify_spans(words: Column) -> Column:
    """Return the document's `spans` that are within `max_edits` word edits of their template, sorted by start."""

    def add_edit_distance(span: Column) -> Column:
        template = span["words"]
        span_words = between(words, span["start_word"], span["end_word"])
        edits = levenshtein(
            _encode_words_as_chars(span_words, template),
            _encode_words_as_chars(template, template),
        )
        return span.withField("edits", edits).withField(
            "end_word", least(span["end_word"], F.size(words))
        )

    return sort_array(
        F.filter(
            transform("spans", add_edit_distance),
            lambda span: span["edits"] <= span["max_edits"],
        )
    )


def _encode_words_as_chars(words: Column, template: Column) -> Column:
    """Encode each word as a character whose code point is its first position in the template, or 0 if absent."""
    codes = transform(
        words, lambda word: lpad(F.hex(array_position(template, word)), 4, "0")
    )
    return decode(unhex(array_join(codes, "")), "UTF-16BE")


def _overlap_search_radius(matches: Column) -> Column:
    """Use exponential search to find an index distance at or beyond which matches sorted by start never overlap."""

    def expand_radius(radius: Column, _step: Column) -> Column:
        overlapping = F.filter(
            matches,
            lambda match, i: get(matches, i + radius)["start_word"] < match["end_word"],
        )
        return when(F.size(overlapping) > 0, 2 * radius).otherwise(radius)

    return aggregate(indexes(F.length(F.bin(F.size(matches)))), lit(1), expand_radius)


def _resolve_overlaps(matches: Column) -> Column:
    """Drop fuzzy matches that overlap a better match, and score the rest.

    Only nearby matches are compared, since a list of third-party notices may contain many thousands.
    """

    def rank_key(match: Column) -> Column:
        return array(F.size(match["words"]) - match["edits"], -match["edits"])

    def select_best_matches(radius: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            def is_better_overlap(other: Column) -> Column:
                overlaps = (other["start_word"] < match["end_word"]) & (
                    match["start_word"] < other["end_word"]
                )
                return overlaps & (rank_key(other) > rank_key(match))

            return (match["edits"] == 0) | ~exists(
                between(matches, i - radius + 1, i + radius), is_better_overlap
            )

        return F.filter(matches, should_keep)

    def to_output_struct(match: Column) -> Column:
        fields = (
            match[name].alias(name)
            for name in ("start_word", "end_word", "template_no", "label")
        )
        return struct(
            *fields, (1 - match["edits"] / F.size(match["words"])).alias("score")
        )

    return transform(
        let(_overlap_search_radius(matches), select_best_matches), to_output_struct
    )
