"""Mix data sources to target weights using Poisson resampling.

All randomness comes from hashing the document with a seed, so the mixture and its order are deterministic
across task retries and input partitionings. Only built-in expressions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    ifnull,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from sheetlake.functions.text import or_empty
from sheetlake.llm.arrays import indexes, let, running_sums
from sheetlake.operators.relational import lookup_join
from sheetlake.sources.scratch import materialize

# Copies are exploded in two stages, in batches of at most this size, so high rates do not create huge arrays.
_COPY_BATCH_SIZE = 2**16


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share and return the documents in random order.

    See `repetition_rates` for how weights are applied. Each document's copy count is Poisson-distributed with
    its source's rate as the mean, so about 37% of documents are dropped even at a rate of 1.

    All input columns are preserved regardless of their names. `numbered` adds `copy_no`, `n_copies` and the
    sort key `shuffle_key`, replacing any existing columns with those names. A null source is treated as a
    separate source. Rows with null ids or null, empty or very long texts are sampled normally. Rows with the
    same id, source and text get the same copy count and sort keys. An empty input returns no rows.
    """
    rates = repetition_rates(docs, weights, temperature, epochs).filter("rate > 0")
    cdf_tables = materialize(
        rates.select("source", poisson_table(col("rate")).alias("law")),
        "poisson-tables",
    )
    doc_hash = xxhash64(lit(seed), "doc_id", "source", "text")
    alias_to_name = {f"own_{i}": name for i, name in enumerate(docs.columns)}
    hashed_docs = docs.select("source", doc_hash, "*").toDF(
        "source", "identity", *alias_to_name
    )
    n_copies = poisson_quantile(col("law"), _hash_to_uniform(col("identity")))
    sampled = lookup_join(hashed_docs, cdf_tables, ["source"], "inner").select(
        "identity", *alias_to_name, n_copies.alias("n_copies")
    )

    batch_start = col("step") * _COPY_BATCH_SIZE
    copy_numbers = sequence(
        batch_start, least(batch_start + _COPY_BATCH_SIZE, col("n_copies")) - 1
    )
    shuffled = (
        sampled.withColumn(
            "step", explode(indexes(ceil(col("n_copies") / _COPY_BATCH_SIZE)))
        )
        .withColumn("copy_no", explode(copy_numbers))
        .withColumn("shuffle_key", xxhash64("identity", "copy_no"))
        .orderBy("shuffle_key")
    )
    metadata_cols = ("copy_no", "n_copies", "shuffle_key") if numbered else ()
    input_cols = (
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in metadata_cols
    )
    return shuffled.select(*input_cols, *metadata_cols)


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size`, target `share` of the mixture and required sampling `rate` for each `source`.

    Sizes are character counts plus one end-of-document marker per document, and the mixture is `epochs` times
    the corpus size. Shares are the `weights` normalized over the sources present; unlisted sources get zero.
    Without weights, shares are proportional to size ** (1 / temperature), which flattens the distribution.
    """
    if (
        epochs < 0
        or temperature <= 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, and the temperature must be positive."
        )
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(length(or_empty("text")) + 1).alias("size")),
        "sources",
    )
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _weight_by_name(weights)
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    return sizes.withColumns(
        {
            "share": share,
            "rate": share * float(epochs * (total_size or 0)) / col("size"),
        }
    )


def poisson_table(mean: Column) -> Column:
    """Build a Poisson CDF table for a positive mean, with `cumulative` probabilities starting at count `least`.

    The truncated tail mass is below the resolution of the uniform samples. Probabilities are computed with the
    recurrence p(count) = p(count - 1) * mean / count to avoid exp(-mean), which underflows.
    """
    half_width = 10 * sqrt(mean) + 10
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))
    log_factors = transform(
        counts, lambda count: when(count > min_count, log(mean / count)).otherwise(0.0)
    )
    unnormalized_cdf = running_sums(
        transform(running_sums(log_factors), lambda log_mass: exp(log_mass))
    )
    cdf = let(
        unnormalized_cdf,
        lambda sums: transform(sums, lambda mass: mass / element_at(sums, -1)),
    )
    return struct(min_count.alias("least"), cdf.alias("cumulative"))


def poisson_quantile(cdf_table: Column, probability: Column) -> Column:
    """Return the smallest count in a `poisson_table` whose CDF exceeds `probability`, which must be below 1."""
    return cdf_table["least"] + size(
        F.filter(cdf_table["cumulative"], lambda cdf_value: cdf_value <= probability)
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def _weight_by_name(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = lit(list(named_weights)).cast("array<string>")
    values = lit(list(named_weights.values())).cast("array<double>")
    weight = try_element_at(map_from_arrays(names, values), col("source"))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        ifnull(weight, lit(0.0))
    )
