"""URL filtering with explicit rules, falling back to two character-level n-gram language models.

One Markov model is trained on accepted URLs and another on rejected ones. Both interpolate all
context lengths up to their order with Witten-Bell smoothing, so each position uses as much context
as the training data supports. A URL's score is the difference of its two per-character
log-likelihoods, calibrated into a rejection probability on held-out examples.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    instr,
    left,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    substr,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from smeltery.functions.logic import case_when
from smeltery.llm.frames import with_struct_fields, with_summary
from smeltery.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Model alphabet: letters, 0 for any digit, this punctuation, * for anything else, and ^ and $ as
# start and end markers.
_URL_PUNCTUATION = "./_?=&-"
_N_SYMBOLS = len(ascii_lowercase) + len(_URL_PUNCTUATION) + len("0*^$")
_MAX_BROADCAST_GRAMS = 2_000_000
_CALIBRATION_FOLDS = 5
_CLASSES = ("accepted", "rejected")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's host and path prefix, such as example.org/en/."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Counts of each n-gram (`gram`, of `order` + 1 symbols) in `accepted` and `rejected` URLs.

    `calibration` is the slope and intercept that map a score to the log-odds of rejection.
    """

    counts: DataFrame
    order: int
    calibration: tuple[float, float] | None = None


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add the columns of `apply_url_rules` and `score_urls`, with a non-null `verdict` on each row.

    If no rule matches, a URL is blocked when its rejection probability is at least
    `min_probability`, and allowed when it is lower or null. If `model` is not given, one is trained
    on the URLs that match a rule.

    A null URL, or one without ://, has no host, rule or score, and is allowed. Long URLs are not
    truncated. Duplicate rows get identical results, empty input gives empty output, and input
    columns with the same name as an output column are overwritten.
    """
    if model is None:
        labeled = apply_url_rules(pages.select(col(url_column).alias("url")), rules)
        model = fit_url_model(labeled.withColumn("rejected", col("verdict") == "block"))
    classified = apply_url_rules(
        score_urls(pages, model, url_column), rules, url_column
    )
    predicted = when(col("reject_probability") >= min_probability, "block").otherwise(
        "allow"
    )
    return classified.withColumn("verdict", coalesce("verdict", predicted))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, plus the longest matching `rule` and its `verdict`.

    The host runs from the first :// to the next /, ? or #, with A-Z lowercased, and the path from
    there to the next ? or #. Ties between rules of equal length go to the first one listed. If no
    rule matches, rule and verdict are null.
    """
    url = coalesce(col(url_column), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = with_struct_fields(
        pages, struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )

    def matches_rule(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        return in_domain & col("path").startswith(rule.path)

    def build_result(name: str | None, verdict: str | None) -> Column:
        fields = {"rule": name, "verdict": verdict}
        return struct(
            *(lit(value).cast("string").alias(field) for field, value in fields.items())
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    branches = [
        (matches_rule(rule), build_result(rule.name, rule.verdict))
        for rule in longest_first
    ]
    no_match = build_result(None, None)
    return with_struct_fields(
        parsed, case_when(branches, no_match) if rules else no_match
    )


def fit_url_model(
    examples: DataFrame,
    order: int = 3,
    url_column: str = "url",
    label_column: str = "rejected",
) -> UrlModel:
    """Fit n-gram counts on examples whose boolean label is true for rejected URLs.

    Examples without a label or a URL are ignored; all others count, including those that normalize
    to the same URL. For calibration, a fifth of the normalized URLs is held out and scored by a
    model trained on the rest, with the rejection rate of all examples as the prior. If the held-out
    set lacks one of the classes, or the model does not separate them, the model is left
    uncalibrated and gives no probabilities.
    """
    normalized = examples.select(
        _spelling(col(url_column)).alias("spelling"), col(label_column).alias("label")
    )
    is_held_out = pmod(xxhash64("spelling"), lit(_CALIBRATION_FOLDS)) == 0
    normalized = (
        normalized.dropna().groupBy("spelling", "label").agg(count("*").alias("urls"))
    )
    normalized = materialize(normalized.withColumn("held_out", is_held_out), "urls")
    url_count = col("urls")
    label = col("label")
    score = col("score")
    class_counts = [
        F.sum(when(in_class, url_count).otherwise(0)).alias(name)
        for name, in_class in zip(_CLASSES, (~label, label), strict=True)
    ]
    ngrams = normalized.select("held_out", label, url_count, _explode_ngrams(order))
    counts = materialize(ngrams.groupBy("gram", "held_out").agg(*class_counts), "grams")

    held_out = normalized.where("held_out").select(
        _key(col("spelling")), label, url_count, "spelling"
    )
    scores = _score_spellings(held_out, UrlModel(counts.where("NOT held_out"), order))
    mean = F.sum(url_count * score) / F.sum(url_count)
    variance = F.sum(url_count * score * score) / F.sum(url_count) - mean * mean
    label_stats = scores.groupBy(label).agg(F.sum(url_count), mean, variance).collect()
    moments = {is_rejected: stats for is_rejected, *stats in label_stats}
    return UrlModel(
        counts, order, _calibrate(moments, *normalized.agg(*class_counts).first())
    )


def score_urls(pages: DataFrame, model: UrlModel, url_column: str = "url") -> DataFrame:
    """Add each URL's `score`, in nats per symbol, and its `reject_probability`.

    A positive score means that the URL is more likely under the rejected model. Each distinct
    normalized URL is scored once, and pages that share a frequent one are spread over many tasks to
    avoid skew.
    """
    normalized_url = _spelling(col(url_column))
    distinct_urls = pages.select(normalized_url.alias("spelling")).dropna().distinct()
    scores = _score_spellings(
        materialize(distinct_urls.select(_key(col("spelling")), "*"), "urls"), model
    )
    probability = lit(None).cast("double")
    if model.calibration:
        slope, intercept = model.calibration
        probability = 1 / (1 + exp(-(slope * col("score") + intercept)))
    return with_summary(
        pages,
        _key(normalized_url),
        scores.withColumn("reject_probability", probability),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _spelling(url: Column) -> Column:
    """Strip the scheme and normalize the URL to the model alphabet. Null if there is no scheme."""
    without_scheme = when(url.contains("://"), substr(url, instr(url, "://") + 3))
    return regexp_replace(
        regexp_replace(_ascii_lower(without_scheme), "[1-9]", "0"),
        f"[^a-z0{_URL_PUNCTUATION}]",
        "*",
    )


def _key(normalized_url: Column) -> Column:
    """Hash a normalized URL into a compact join key, since it is repeated on every n-gram row."""
    return unhex(md5(normalized_url)).alias("key")


def _explode_ngrams(order: int) -> Column:
    """Explode `spelling` into n-grams: one ending at each symbol and one at the end marker."""
    padded = concat(lit("^" * order), "spelling", lit("$"))
    return explode(regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"))).alias(
        "gram"
    )


def _score_spellings(normalized: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `score` of each `spelling`, keyed by the other columns, which must identify it."""
    key_columns = normalized.drop("spelling").columns
    ngrams = normalized.select(*key_columns, _explode_ngrams(model.order))
    log_ratios = _broadcast_if_small(
        _compute_log_ratios(ngrams.select("gram").distinct(), model), model.order
    )
    # Decimal addition is exact, so the score does not depend on row order.
    score = avg(col("log_ratio").cast("decimal(18, 12)")).cast("double")
    return (
        ngrams.join(log_ratios, "gram").groupBy(*key_columns).agg(score.alias("score"))
    )


def _compute_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the log-likelihood ratio (rejected over accepted) of each n-gram's last symbol."""
    lengths = range(1, model.order + 2)
    suffixes = explode(
        array(*(right("gram", lit(length)) for length in lengths))
    ).alias("ending")
    context = left("ending", F.length("ending") - 1).alias("context")
    suffix_counts = model.counts.select(suffixes, *_CLASSES).groupBy("ending")
    suffix_counts = suffix_counts.agg(*(F.sum(name).alias(name) for name in _CLASSES))
    context_counts = suffix_counts.groupBy(context).agg(
        *(F.sum(name).alias(f"{name}_total") for name in _CLASSES),
        *(count_if(col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
    )
    levels = (
        ngrams.select("gram", suffixes)
        .select("*", context)
        .join(_broadcast_if_small(suffix_counts, model.order), "ending", "left")
        .join(_broadcast_if_small(context_counts, model.order), "context", "left")
        .fillna(0)
    )
    level = struct(
        F.length("ending"), *levels.drop("gram", "ending", "context").columns
    )
    sorted_levels = levels.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )

    def smoothed_probability(name: str) -> Column:
        def interpolate(lower_order: Column, level: Column) -> Column:
            total = level[f"{name}_total"]
            n_types = level[f"{name}_kinds"]
            return coalesce(
                try_divide(level[name] + n_types * lower_order, total + n_types),
                lower_order,
            )

        return aggregate("levels", lit(1 / _N_SYMBOLS), interpolate)

    log_ratio = log(smoothed_probability("rejected") / smoothed_probability("accepted"))
    return sorted_levels.select("gram", log_ratio.alias("log_ratio"))


def _broadcast_if_small(df: DataFrame, order: int) -> DataFrame:
    """Broadcast a table with one row per n-gram if the number of possible n-grams is small."""
    return broadcast(df) if _N_SYMBOLS ** (order + 1) <= _MAX_BROADCAST_GRAMS else df


def _calibrate(
    moments: dict[bool, list[float]], total_accepted: int, total_rejected: int
) -> tuple[float, float] | None:
    """Return the log-odds slope and intercept for two normal distributions with pooled variance.

    The prior comes from all examples, as one frequent URL can skew the held-out class balance.
    """
    if len(moments) < 2:
        return None
    n_accepted, accepted_mean, accepted_var = moments[False]
    n_rejected, rejected_mean, rejected_var = moments[True]
    if rejected_mean <= accepted_mean:
        return None
    pooled_var = (n_accepted * accepted_var + n_rejected * rejected_var) / (
        n_accepted + n_rejected
    )
    slope = (rejected_mean - accepted_mean) / max(pooled_var, 1e-4)
    return (
        slope,
        math.log(total_rejected / total_accepted)
        - slope * (rejected_mean + accepted_mean) / 2,
    )
