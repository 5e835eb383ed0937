"""Quality rules for documents, and verdicts on whole hosts from how often their documents fail.

A host with three documents that all fail says little, and one with three thousand says a lot. So failure
rates are shrunk towards the corpus mean under a beta prior, whose strength is estimated from how much the
hosts differ beyond chance. Everything runs as built-in expressions.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    btrim,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    ifnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from sheetlake.functions.text import or_empty
from sheetlake.llm.arrays import indexes, let
from sheetlake.llm.words import NON_WHITESPACE_PATTERN, extract_words
from sheetlake.operators.relational import lookup_join
from sheetlake.sources.scratch import materialize

# When a document fails, as conditions on the fields of `text_signals`.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}
MAX_HOST_RATE = 0.5

_REPEAT_WINDOW = 3
# The prior counts as at least one document and at most a million.
_CORRELATION_RANGE = (1e-6, 0.5)


class BetaPrior(NamedTuple):
    """A belief about a host's failure rate, worth as much as `strength` documents."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """Per document: `doc_id`, `host`, its `text_signals`, `failed_rules`, `host_rate`, `host_rejected`, `kept`.

    `host` names a column of URLs or host names. A document is kept if it fails no rule and its host is not
    rejected; see `judge_hosts`.

    Every input row is counted and returned, also a repeated one or one without id. A null text is empty and
    so too short, and a text of any length is measured whole. A value exactly on a limit passes. Documents
    without a host are judged by the rules alone. An empty table gives no rows; other columns are ignored.
    """
    return _evaluate_quality(docs, col("doc_id"), host, rules, max_host_rate)


def drop_low_quality(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns unchanged, whatever their names."""
    return (
        _evaluate_quality(docs, struct("*").alias("row"), host, rules, max_host_rate)
        .filter("kept")
        .select("row.*")
    )


def evaluate_hosts(
    checked: DataFrame,
    rules: Mapping[str, str] = RULES,
    max_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """From rows of (`host`, `failed_rules`), each host's failures by rule, shrunk rate and verdict.

    A host is rejected if its shrunk rate is over `max_rate` and over two posterior standard deviations above
    the corpus mean. Without the second condition, a poor crawl would lose its good documents too.
    """
    failures = (
        count_if(array_contains("failed_rules", name)).alias(name) for name in rules
    )
    counts = (
        checked.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            count_if(F.size("failed_rules") > 0).alias("n_failed"),
            struct(*failures).alias("failures"),
        )
    )
    counts = materialize(counts, "hosts")
    prior = fit_prior(counts)
    evidence = col("n_docs") + prior.strength
    rate = (col("n_failed") + prior.mean * prior.strength) / evidence
    deviation = sqrt(rate * (1 - rate) / (evidence + 1))
    rejected = (rate > max_rate) & (rate - 2 * deviation > prior.mean)
    return counts.withColumns({"host_rate": rate, "host_rejected": rejected})


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to all hosts' `n_failed` of `n_docs`, by the method of moments (Kleinman, 1973)."""
    size = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    sums = counts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    )
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = sums.first()
    mean = n_failed / n_docs if n_hosts else 0.0
    least, most = _CORRELATION_RANGE
    correlation = least
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        spread = (squared_failures - n_docs * mean**2) / (mean * (1 - mean))
        by_chance = n_hosts - 1
        correlation = min(
            max(
                (spread - by_chance) / (n_docs - squared_sizes / n_docs - by_chance),
                least,
            ),
            most,
        )
    return BetaPrior(mean, 1 / correlation - 1)


def domain_of(address: Column) -> Column:
    """The lower-cased host of a URL or bare name, without user, port and a leading www. or m.; null if none."""
    host = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www\d*|m)\.(?=[^/?#:]*\.[^/?#:]))?(\[[^\]]*\]|[^/?#:]*)"
    return nullif(
        btrim(regexp_extract(lower(trim(address)), host, 1), lit(".")), lit("")
    )


def text_signals(text: Column) -> Column:
    """What the rules look at, as a struct of counts.

    - `n_words`, `word_chars`: runs between ASCII white space, and the code points in them;
    - `n_symbols`: characters among # * $ % & | < >;
    - `n_lines`, `n_dup_lines`: lines with a word, and those of them that equal an earlier line;
    - `n_repeat_words`: words in a window of three that occurs more than once, its first place included.
    """
    text = or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(text) - length(regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        extract_words(text),
        lambda words: let(lines, lambda lines: counted(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side.

    Numbers sort much faster than text. So each window is first a hash above its start, and only those whose
    hash repeats are sorted and compared by their words.
    """

    def words_from(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_REPEAT_WINDOW)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*words_from(start)), 32) + start

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *words_from(start)).alias("content"), start.alias("start")
        )

    codes = transform(indexes(F.size(words) - _REPEAT_WINDOW + 1), hashed)
    suspects = transform(
        _filter_duplicate_keys(codes, lambda code: shiftright(code, 32)), spelled
    )
    starts = _filter_duplicate_keys(suspects, lambda window: window["content"])["start"]
    places = transform(
        starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.size(array_distinct(flatten(places)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key, by which they must sort first, is also that of another."""

    def twinned(in_order: Column) -> Column:
        def has_twin(value: Column, index: Column) -> Column:
            before, after = (key(get(in_order, index + step)) for step in (-1, 1))
            return (key(value) == before) | (key(value) == after)

        return F.filter(in_order, has_twin)

    return let(sort_array(values), twinned)


def _evaluate_quality(
    docs: DataFrame,
    carried: Column,
    host: str,
    rules: Mapping[str, str],
    max_host_rate: float,
) -> DataFrame:
    """The texts are measured once, and stored with the column `carried` until their hosts are judged."""
    domain = domain_of(col(host).cast("string")).alias("host")
    measured = materialize(
        docs.select(carried, domain, text_signals(col("text")).alias("signals")),
        "signals",
    )
    failed = array_compact(
        array(*(when(expr(rule), name) for name, rule in rules.items()))
    )
    checked = (
        measured.select("*", "signals.*")
        .drop("signals")
        .withColumn("failed_rules", failed)
    )
    hosts = evaluate_hosts(checked, rules, max_host_rate).select(
        "host", "host_rate", "host_rejected"
    )
    rejected = ifnull("host_rejected", lit(False))
    verdicts = {
        "host_rejected": rejected,
        "kept": (F.size("failed_rules") == 0) & ~rejected,
    }
    return lookup_join(checked, hosts, ["host"]).withColumns(verdicts)
