"""Filter URLs by rules, falling back to the likelihood ratio of two character n-gram language models.

URLs that match a rule are used to train two Markov models, one for allowed and one for blocked URLs. Both use
Witten-Bell smoothing and keep every recurring n-gram, so the effective order varies with the data and model
size grows with the corpus. The implementation uses only DataFrame operations: no Python runs on the
executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sha1,
    size,
    split,
    substring_index,
    tanh,
    translate,
    unhex,
    when,
    xxhash64,
)

from stallbook.llm.frames import left_join_as_struct
from stallbook.llm.hot_keys import MAX_BROADCAST_ROWS, skew_aware_lookup, count_by_key
from stallbook.runtime import materialize_to_parquet

VERDICTS = ("allow", "block")
START, END = "\x02", "\x03"
# Uniform prior probability of a character.
BASE_PROBABILITY = 1 / 256
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CHUNK_LENGTH = 256


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit(""))


def _host_and_path() -> dict[str, Column]:
    host, path = (
        regexp_extract(_url(), _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _url_key() -> Column:
    return unhex(sha1(_url()))


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Parse rules like ``("block", "example.org/ads/")`` into ``verdict``, ``host`` and ``path`` columns."""
    rule_exprs = [array(lit(verdict), lit(rule)) for verdict, rule in rules]
    raw_rules = spark.range(0, 1, 1, 1).select(
        explode(array(*rule_exprs).cast("array<array<string>>")).alias("rule")
    )
    return raw_rules.selectExpr(
        "rule[0] AS verdict",
        "substring_index(rule[1], '/', 1) AS host",
        "regexp_extract(rule[1], '/.*', 0) AS path",
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` per URL ``key``, via an equi-join on host suffixes."""
    valid_rules = rules.filter(
        col("verdict").isin(*VERDICTS) & (col("host") != "")
    ).select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = valid_rules.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    matches = (
        urls.withColumn("domain", explode(domains))
        .join(valid_rules, "domain")
        .filter("startswith(path, prefix)")
    )
    longest_match = "max(struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)) AS best"
    return (
        matches.groupBy("key")
        .agg(expr(longest_match))
        .select("key", "best.rule", "best.verdict")
    )


def _explode_char_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Replace ``text`` with one row per character, holding the ``gram`` of up to ``order`` characters ending there.

    Spark scans a string linearly to find a position, so long texts are first split into overlapping chunks.
    """
    other_cols = [name for name in urls.columns if name != "text"]
    chunks = urls.selectExpr(
        "*", f"explode(sequence(0, length(text) - 1, {_CHUNK_LENGTH})) AS done"
    ).selectExpr(
        *other_cols,
        f"least(done, {order}) AS overlap",
        f"substring(text, done + 1 - least(done, {order}), {_CHUNK_LENGTH} + least(done, {order})) AS stretch",
    )
    positions = chunks.selectExpr(
        "*", "explode(sequence(overlap + 1, length(stretch))) AS place"
    )
    ngram_expr = (
        f"substring(stretch, greatest(place - {order}, 0) + 1, least(place, {order}))"
    )
    return positions.selectExpr(*other_cols, f"{ngram_expr} AS gram")


def _explode_suffixes(ngrams: DataFrame, shortest: str = "1") -> DataFrame:
    """Explode each ``gram`` into its suffixes of length ``shortest`` or more, keeping the original as ``whole``."""
    full_ngrams = ngrams.withColumnRenamed("gram", "whole")
    with_sizes = full_ngrams.selectExpr(
        "*", f"explode(sequence({shortest}, length(whole))) AS size"
    )
    return with_sizes.withColumn("gram", expr("right(whole, size)")).drop("size")


def _per_verdict_exprs(template: str) -> list[Column]:
    return [expr(template.format(v=verdict)) for verdict in VERDICTS]


def _fit_ngram_probabilities(
    examples: DataFrame, order: int, min_count: int
) -> DataFrame:
    """Return frequent n-grams with each model's discounted probability (``share``) and backoff weight (``escape``).

    A character's probability is ``share + escape * p``, where ``p`` is its probability given a context one
    character shorter. The mass of pruned n-grams goes to ``escape``. A context has at most one row per character.
    """
    ngrams = _explode_char_ngrams(examples.select("text", "verdict"), order).filter(
        col("gram") != START
    )
    ngram_counts = ngrams.groupBy("gram").agg(
        *_per_verdict_exprs("count_if(verdict = '{v}') AS {v}")
    )
    counts = (
        _explode_suffixes(ngram_counts)
        .groupBy("gram")
        .agg(*_per_verdict_exprs("sum({v}) AS {v}"))
    )
    counts = counts.selectExpr(
        "*", "left(gram, length(gram) - 1) AS context", "allow + block AS total"
    )
    discounted_probs = _per_verdict_exprs(
        "{v} / greatest(sum({v} + least({v}, 1)) OVER (PARTITION BY context), 1) AS share_{v}"
    )
    frequent_ngrams = (
        counts.select("gram", "context", "total", *discounted_probs)
        .filter(f"total >= {min_count}")
        .drop("total")
    )
    backoff_weights = _per_verdict_exprs(
        "1 - sum(share_{v}) OVER (PARTITION BY context) AS escape_{v}"
    )
    return materialize_to_parquet(frequent_ngrams.select("*", *backoff_weights))


def fit_log_ratio_weights(
    examples: DataFrame,
    order: int,
    min_count: int,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Fit both models on all ``text`` and ``verdict`` rows and combine them into one ``weight`` per ``gram``.

    A character's log-probability sums ``ln(escape)`` for each of its contexts and a lift term for each retained
    n-gram ending at it. A text's block-to-allow log-likelihood ratio is therefore a sum over its substrings.
    """
    ngram_probs = _fit_ngram_probabilities(examples, order, min_count)
    suffixes = _explode_suffixes(ngram_probs.select("gram"))
    backoff_levels = _per_verdict_exprs(
        "sort_array(collect_list((length(gram), share_{v} AS share, escape_{v} AS escape))) AS {v}"
    )
    backoff_chains = (
        skew_aware_lookup(
            suffixes, count_by_key(suffixes, "gram"), ngram_probs, max_broadcast
        )
        .groupBy("whole")
        .agg(*backoff_levels)
    )
    lower_order_prob = f"aggregate(slice({{v}}, 1, size({{v}}) - 1), {BASE_PROBABILITY}D, (p, at) -> at.share + at.escape * p)"
    lift_template = (
        "1 + element_at({v}, -1).share / (element_at({v}, -1).escape * "
        + lower_order_prob
        + ") AS {v}"
    )
    lifts = backoff_chains.select(
        col("whole").alias("gram"), *_per_verdict_exprs(lift_template)
    )
    backoff_weights = ngram_probs.groupBy(col("context").alias("gram")).agg(
        *_per_verdict_exprs("max(escape_{v}) AS {v}")
    )
    return materialize_to_parquet(
        lifts.unionByName(backoff_weights)
        .groupBy("gram")
        .agg(expr("sum(ln(block / allow)) AS weight"))
    )


def compute_log_ratios(
    urls: DataFrame,
    weights: DataFrame,
    order: int,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the distinct rows of ``urls``, replacing ``text`` with its mean ``log_ratio`` per predicted character.

    Each distinct n-gram is scored once, so a character costs one lookup regardless of ``order``. The empty
    n-gram is a context of every character except ``START``, which isn't predicted.
    """
    ngrams = _explode_char_ngrams(urls, order)
    ngram_counts = count_by_key(ngrams, "gram")
    suffixes = _explode_suffixes(
        ngram_counts.select("gram"), shortest=f"int(whole = '{START}')"
    )
    suffix_weights = skew_aware_lookup(
        suffixes, count_by_key(suffixes, "gram"), weights, max_broadcast
    ).groupBy(col("whole").alias("gram"))
    char_weights = skew_aware_lookup(
        ngrams,
        ngram_counts,
        materialize_to_parquet(suffix_weights.agg(F.sum("weight").alias("weight"))),
        max_broadcast,
    )
    per_url = char_weights.groupBy(*(name for name in urls.columns if name != "text"))
    return per_url.agg(
        expr(f"coalesce(sum(weight), 0) / count_if(gram <> '{START}') AS log_ratio")
    )


def _fit_platt_scaling(histogram: list[Row]) -> tuple[float, float]:
    """Fit the slope and intercept that map log ratios to log-odds, using Newton's method with smoothed targets."""
    num_allowed, num_blocked = (
        sum(row.urls for row in histogram if row.verdict == verdict)
        for verdict in VERDICTS
    )
    if not num_blocked or not num_allowed:
        return 1.0, 0.0
    targets = {
        "block": (num_blocked + 1) / (num_blocked + 2),
        "allow": 1 / (num_allowed + 2),
    }
    slope = intercept = 0.0
    for _ in range(30):
        gradient, hessian = [0.0, 0.0], [1e-6, 0.0, 1e-6]
        for ratio, verdict, count in histogram:
            prob = 0.5 + 0.5 * math.tanh(0.5 * (slope * ratio + intercept))
            gradient = [
                total + count * (targets[verdict] - prob) * ratio**power
                for power, total in enumerate(gradient)
            ]
            hessian = [
                total + count * prob * (1 - prob) * ratio**power
                for power, total in enumerate(hessian)
            ]
        determinant = hessian[0] * hessian[2] - hessian[1] ** 2
        slope += (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant
        intercept += (hessian[2] * gradient[0] - hessian[1] * gradient[1]) / determinant
    return slope, intercept


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on all ``log_ratio`` and ``verdict`` rows, aggregated into a fixed-size histogram."""
    bins = held_out.groupBy(
        F.round(expr("greatest(least(log_ratio, 20), -20)"), 2).alias("ratio"),
        "verdict",
    )
    return _fit_platt_scaling(sorted(bins.agg(F.count("*").alias("urls")).collect()))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.5,
    order: int = 8,
    min_count: int = 2,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match applies; ties go to the longer host,
    then to block. Rules without a host or verdict are ignored. An unmatched URL is blocked if its probability
    exceeds ``threshold``. About 80% of the matched URLs are used for training and the rest for calibration.
    The models keep every n-gram of up to ``order`` characters that occurs at least ``min_count`` times.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. If no URL matches a
    rule, the probability is 0.5. Each distinct URL is classified once, without truncation. All input rows are
    returned, and other columns pass through unless an added column of the same name overwrites them.
    """
    schemeless_url = translate(
        regexp_replace(_url(), "^[A-Za-z][A-Za-z0-9+.-]*://", ""), START + END, "  "
    )
    text = concat(lit(START), _ascii_lower(schemeless_url), lit(END))
    urls = (
        pages.select(_url().alias("url"))
        .distinct()
        .withColumns({"key": _url_key(), **_host_and_path()})
    )
    with_rules = materialize_to_parquet(
        urls.select("key", text.alias("text")).join(
            _match_longest_rules(urls, rules), "key", "left"
        )
    )

    has_rule = col("verdict").isNotNull()
    is_held_out = pmod(xxhash64("text"), lit(5)) == 0
    weights = fit_log_ratio_weights(
        with_rules.filter(has_rule & ~is_held_out), order, min_count, max_broadcast
    )
    ratios = materialize_to_parquet(
        compute_log_ratios(
            with_rules.withColumn("held_out", has_rule & is_held_out),
            weights,
            order,
            max_broadcast,
        )
    )
    slope, intercept = _fit_calibration(ratios.filter("held_out"))

    scored, match_col = left_join_as_struct(pages, _url_key(), ratios.drop("held_out"))
    rule = col(match_col)["rule"]
    ratio = col(match_col)["log_ratio"]
    probability = 0.5 + 0.5 * tanh(0.5 * (slope * ratio + intercept))
    verdict = coalesce(
        col(match_col)["verdict"],
        when(probability > threshold, "block").otherwise("allow"),
    )
    output_cols = {
        "rule": rule,
        "verdict": verdict,
        "log_ratio": ratio,
        "block_probability": probability,
    }
    return scored.withColumns(_host_and_path() | output_cols).drop(match_col)
