"""Test URL rules and character n-gram models on synthetic URLs."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import regexp_replace, substring_index, xxhash64

from smeltery.llm.queries import URL_RULES
from smeltery.llm.urls import (
    UrlRule,
    apply_url_rules,
    fit_url_model,
    classify_urls,
    score_urls,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan, create_df

GOOD = ["library", "museum", "garden", "science"]
BAD = ["casino", "pills", "jackpot", "xxwin"]


def make_random_url(rng, words: list[str], domain_suffix: str) -> str:
    return f"https://{'-'.join(rng.choices(words, k=3))}.{domain_suffix}/{rng.randrange(9999)}"


def fit_witten_bell(urls: list[str]):
    """Fit a reference order-3 Witten-Bell model and return its per-symbol log-likelihood function."""

    def get_transitions(url: str) -> list[tuple[str, str]]:
        padded = "^^^" + re.sub(r"\d", "0", url.partition("://")[2]) + "$"
        return [(padded[pos - 3 : pos], padded[pos]) for pos in range(3, len(padded))]

    counts_by_context = defaultdict(Counter)
    for url in urls:
        for context, symbol in get_transitions(url):
            for start in range(4):
                counts_by_context[context[start:]][symbol] += 1

    def probability(context: str, symbol: str) -> float:
        backoff_prob = probability(context[1:], symbol) if context else 1 / 37
        counts = counts_by_context[context]
        if not counts:
            return backoff_prob
        return (counts[symbol] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(probability(*transition)) for transition in get_transitions(url)
    ) / len(get_transitions(url))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://com/de/a://b.org/", "com", "/de/a://b.org/", "com/de/", "block"),
        ("http://a.org?q=/es/", "a.org", "", None, None),
        ("http://Ä.org:80/\n", "Ä.org:80", "/\n", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = create_df(spark, "url string", [case[:1] for case in cases])
    assert_rows_equal(apply_url_rules(urls_df, URL_RULES), cases)


def test_scores_match_reference_markov_models(spark, rng):
    good_urls, bad_urls = (
        {make_random_url(rng, words, "test") for _ in range(30)}
        for words in (GOOD, BAD)
    )
    examples = [(url, False) for url in good_urls] + [
        (url, True) for url in bad_urls
    ] * 2
    examples += [(None, True), ("https://unlabelled.test/", None)]
    model = fit_url_model(create_df(spark, "url string, rejected boolean", examples))
    test_urls = [make_random_url(rng, GOOD + BAD, "invalid") for _ in range(20)] + [
        "a://",
        "a://q",
    ]
    scored_df = score_urls(
        create_df(spark, "url string", [(url,) for url in test_urls]), model
    )
    accepted_model = fit_witten_bell([*good_urls])
    rejected_model = fit_witten_bell([*bad_urls] * 2)
    expected = {url: rejected_model(url) - accepted_model(url) for url in test_urls}
    assert dict(scored_df.select("url", "score").collect()) == pytest.approx(expected)


def test_urls_differing_only_in_digits_are_all_counted(spark):
    examples = [(f"https://a.test/{1000 + n}.html", n == 0) for n in range(16)]
    model = fit_url_model(create_df(spark, "url string, rejected boolean", examples))
    assert_rows_equal(model.counts.select("accepted", "rejected").distinct(), [(15, 1)])


def test_calibration_weights_every_url_equally(spark, rng):
    rows = [
        (f"{base_url}/{n}", rejected)
        for words, rejected, max_pages in ((GOOD, False, 9), (BAD, True, 3))
        for base_url in [make_random_url(rng, words, "test") for _ in range(40)]
        for n in range(rng.randint(1, max_pages))
    ]
    examples_df = create_df(spark, "url string, rejected boolean", rows)
    normalized_url = regexp_replace(substring_index("url", "://", -1), r"\d", "0")
    held_out = {
        row.url
        for row in examples_df.where(xxhash64(normalized_url) % 5 == 0).collect()
    }
    good_urls, bad_urls = (
        [url for url, label in rows if label == target] for target in (False, True)
    )
    accepted_model, rejected_model = (
        fit_witten_bell([url for url in urls if url not in held_out])
        for urls in (good_urls, bad_urls)
    )
    good_scores, bad_scores = (
        [rejected_model(url) - accepted_model(url) for url in urls if url in held_out]
        for urls in (good_urls, bad_urls)
    )
    pooled_variance = fmean(
        (score - fmean(scores)) ** 2
        for scores in (good_scores, bad_scores)
        for score in scores
    )
    slope = (fmean(bad_scores) - fmean(good_scores)) / pooled_variance
    intercept = (
        math.log(len(bad_urls) / len(good_urls))
        - slope * (fmean(bad_scores) + fmean(good_scores)) / 2
    )
    assert fit_url_model(examples_df).calibration == pytest.approx((slope, intercept))


def test_classifies_unseen_hosts_without_python_udfs(spark, rng):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "b.test", "/")]
    sites = [(GOOD, "a.test", "allow"), (BAD, "b.test", "block")]
    sites += [(GOOD, "c.test", "allow"), (BAD, "c.test", "block")]
    rows = [
        (make_random_url(rng, words, domain_suffix), verdict)
        for words, domain_suffix, verdict in sites * 150
    ]
    rows += [
        (make_random_url(rng, BAD, "a.test"), "allow"),
        (None, "allow"),
        ("", "allow"),
    ] * 2
    rows += [("https://c.test/" + "casino-" * 30_000, "block")]
    pages_df = with_conflicting_columns(
        create_df(spark, "url string, wanted string", rows),
        "verdict",
        "key",
        "_url_key",
    )
    classified_df = classify_urls(pages_df, rules)
    assert_rows_equal(
        classified_df.select("url", "verdict", "key"), [(*row, "extra") for row in rows]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(classified_df)
    )


@pytest.mark.parametrize("urls", [[], ["http://a.org/", "http://b.net/"]])
def test_allows_all_urls_without_rejected_examples(spark, urls):
    classified_df = classify_urls(
        create_df(spark, "url string", [(url,) for url in urls]), URL_RULES
    )
    assert_rows_equal(
        classified_df.select("verdict", "reject_probability"),
        [("allow", None)] * len(urls),
    )
