"""Tests that compare the generic operators with brute-force results on small random datasets."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.operators import relational
from smeltery.operators.asof import asof_join
from smeltery.operators.checks import check_foreign_keys
from smeltery.operators.components import connected_components
from smeltery.operators.dedupe import dedupe_by_key, get_latest_rows
from smeltery.operators.fuzzy import find_fuzzy_matches
from smeltery.operators.joins import Lookup, left_enrich
from smeltery.operators.numbering import (
    assign_surrogate_key,
    rank_descending,
    running_total,
    surrogate_key_sql,
)
from smeltery.operators.sampling import sample_per_stratum
from smeltery.operators.sequences import OffsetColumn, sequence_rows
from smeltery.operators.skew import find_hot_keys
from tests.support import assert_rows_equal, to_multiset, create_df

pytestmark = pytest.mark.usefixtures("small_groups_are_hot")


@pytest.fixture
def rng() -> Random:
    return Random(7)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(("keep", "pick"), [("first", min), ("last", max)])
def test_dedupe_keeps_one_whole_row_regardless_of_input_order(spark, rng, keep, pick):
    options = [None, 1, 2]
    rows = [
        (rng.choice([None, "a", "B"]), *rng.choices(options, k=2)) for _ in range(60)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    expected = [
        (*pick(group, key=lambda row: nulls_first((row[2], row[0]))), len(group))
        for group in groups.values()
    ]
    df = create_df(spark, "name string, key int, day int", rows).repartition(5)
    assert_rows_equal(
        dedupe_by_key(df, ["key"], ["day"], keep, False, count_as="rows"), expected
    )
    assert dedupe_by_key(df, ["key"], ["day"], keep).count() == 2


def test_get_latest_rows_keeps_duplicates_and_null_keys(spark):
    expected = [("a", 2), ("a", 2), (None, 5)]
    df = create_df(spark, "key string, version int", [("a", 1), (None, 4), *expected])
    assert_rows_equal(get_latest_rows(df, ["key"], "version"), expected)


def test_dataframe_and_sql_surrogate_keys_follow_global_sort_order(spark, rng):
    rows = [
        (rng.choice([None, 1, 1, 2]), rng.choice([None, *"aBcé😀～"]))
        for _ in range(300)
    ]
    df = create_df(spark, "day int, name string", rows)
    expected = [
        (key, *row) for key, row in enumerate(sorted(rows, key=nulls_first), start=1)
    ]
    assert_rows_equal(assign_surrogate_key(df, ["day", "name"], "key"), expected)

    df.createOrReplaceTempView("unnumbered")
    query = "SELECT *, struct(day, name) AS place, 1 AS copies FROM unnumbered"
    assert_rows_equal(
        spark.sql(surrogate_key_sql(query, "key", df.columns, 11)), expected
    )


def test_surrogate_key_sql_handles_large_duplicate_counts(spark):
    query = "SELECT least(id, 2) AS value, least(id, 2) AS place, 1 AS copies FROM range(150000)"
    numbered_df = spark.sql(surrogate_key_sql(query, "key", ["value"], 4))
    assert_rows_equal(
        numbered_df, [(key, min(key - 1, 2)) for key in range(1, 150_001)]
    )


def test_running_totals_and_ranks_span_partitions(spark, rng):
    rows = [
        (number, rng.choice([0, 0, 0, rng.randint(-50, 50)])) for number in range(200)
    ]
    df = create_df(spark, "number int, amount int", rows)
    expected_totals = accumulate(amount for _, amount in rows)
    totals_df = running_total(df, ["number"], {"so_far": col("amount")})
    assert_rows_equal(
        totals_df,
        [(*row, total) for row, total in zip(rows, expected_totals, strict=True)],
    )

    expected_ranks = [
        (*row, 1 + sum(other > row[1] for _, other in rows)) for row in rows
    ]
    assert_rows_equal(rank_descending(df, "amount", "rank"), expected_ranks)


def test_lag_and_lead_are_correct_for_hot_and_regular_keys(spark, rng):
    rows = [(rng.choice([None, 0, rng.randint(1, 300)]), step) for step in range(900)]
    df = create_df(spark, "key int, step int", rows)
    hot_keys = find_hot_keys(df, ["key"])
    regular_df, hot_df = (
        split_df.select("key").distinct() for split_df in hot_keys.split(df, ["key"])
    )
    assert {(None,), (0,)} <= to_multiset(hot_df).keys() and regular_df.count() > 100

    expected = []
    for key, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0]):
        steps = [None, *(step for _, step in group), None]
        for n in range(1, len(steps) - 1):
            expected.append((key, steps[n], steps[n - 1], steps[n + 1], n))
    offset_columns = {
        "before": OffsetColumn("step", -1),
        "after": OffsetColumn("step", 1),
    }
    assert_rows_equal(
        sequence_rows(df, ["key"], ["step"], offset_columns, position="position"),
        expected,
    )


def test_left_enrich_normalizes_join_keys_and_fans_out_on_hot_lookup_key(spark):
    rows = [(1, "hot "), (1, "hot "), (2, "K7"), (3, " k7"), (4, None)]
    lookup_rows = [("Hot", n % 5) for n in range(40)] + [("unwanted", 0)] * 40
    lookup_rows += [(f"k{n}", n) for n in range(40)] + [(None, 0)]
    lookup = Lookup(
        create_df(spark, "code string, value int", lookup_rows), "key", "code"
    )
    expected = [(1, "hot ", n % 5) for n in range(80)]
    expected += [(2, "K7", 7), (3, " k7", None), (4, None, None)]
    assert_rows_equal(
        left_enrich(create_df(spark, "id int, key string", rows), [lookup]), expected
    )


def test_foreign_key_check_flags_null_and_orphaned_keys(spark):
    fact_df = create_df(spark, "a int, b int", [(1, 1), (9, 1), (None, 9), (None, 9)])
    dim_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    lookups = {"dim_a": Lookup(dim_df, "a", "key"), "dim_b": Lookup(dim_df, "b", "key")}
    expected = [("dim_a", 9, 1), *[("dim_a", None, 9), ("dim_b", None, 9)] * 2]
    assert_rows_equal(check_foreign_keys(fact_df, lookups), expected)


@pytest.mark.parametrize("version_count", [30, 1500])
def test_asof_join_matches_effective_version(spark, rng, version_count):
    def generate_rows(count: int) -> list[tuple]:
        days = [None, *(date(2024, 1, 1) + timedelta(n) for n in range(500))]
        return [
            (rng.choice([None, "a", "A ", "b"]), rng.choice(days), n)
            for n in range(count)
        ]

    versions = generate_rows(version_count)
    events = generate_rows(300) * 2

    def find_effective_version(key: str | None, day: date | None) -> tuple:
        candidates = [
            (start, version)
            for code, start, version in versions
            if key
            and code
            and day
            and start
            and code[0].upper() == key[0].upper()
            and start <= day
        ]
        return max(candidates, default=(None, None))

    lookup = Lookup(
        create_df(spark, "code string, start date, version int", versions),
        "key",
        "code",
    )
    df = create_df(spark, "key string, day date, event int", events)
    joined_df = asof_join(df, lookup, "day", "start", ["version"])
    assert_rows_equal(
        joined_df, [(*event, *find_effective_version(*event[:2])) for event in events]
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, rng):
    shuffled_nodes = rng.sample(range(100, 160), 60)
    components = [range(-70, 0), range(100, 160), range(200, 250), range(300, 303)]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_nodes),
        *((249, leaf) for leaf in components[2]),
    ]
    edges += [*combinations(components[3], 2), (302, 300), (400, 400), (None, 300)]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_rows_equal(
        result_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_fuzzy_matching_finds_all_pairs_for_any_string_length(spark, rng):
    def misspell(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    base_names = [
        "".join(rng.choices("abé", k=length)) for length in (1, 4, 7, 64, 66, 90)
    ]
    rows = [
        (n, rng.choice([1, 1, 2]), misspell(rng.choice(base_names))) for n in range(120)
    ]
    expected = [
        (a[0], b[0], a[1], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 2
    ]
    unmatched_rows = [(200, None, "a"), (201, None, "a"), (202, 1, None), (203, 3, "a")]
    df = create_df(spark, "id int, block int, name string", rows + unmatched_rows)
    assert_rows_equal(find_fuzzy_matches(df, "id", ["block"], "name", 2), expected)


def test_count_distinct_handles_small_and_large_groups(spark):
    df = spark.range(30_000).selectExpr(
        "least(id div 10, 2) AS key", "nullif(id % 7, 0) AS value"
    )
    counts_df = relational.count_distinct_by_key(
        df, "key", {"values": col("value")}, [F.count("*")]
    )
    assert_rows_equal(counts_df, [(0, 10, 6), (1, 10, 6), (2, 29_980, 6)])


def test_strings_are_grouped_and_sorted_using_source_collation(spark):
    df = create_df(
        spark, "n int, name string", list(enumerate(["b", "C", "a ", None, "A", " z"]))
    )
    expected_counts = [("A", 2), ("b", 1), ("C", 1), (None, 1), (" z", 1)]
    assert_rows_equal(relational.group_count(df, ["name"]), expected_counts)
    assert [row.n for row in relational.sort_rows(df, [2, 1]).collect()] == [
        3,
        5,
        2,
        4,
        0,
        1,
    ]


def test_sampling_depends_on_rows_and_seed_but_not_partitioning(spark):
    rare_rows = [("rare", None), ("rare", 1), ("rare", 1)]
    df = create_df(
        spark, "kind string, value int", rare_rows + [("common", n) for n in range(500)]
    )
    sample = to_multiset(sample_per_stratum(df, "kind", 20, seed=1))
    assert Counter(
        (kind, value) for kind, _, _, value in sample if kind == "rare"
    ) == Counter(rare_rows)
    common_rows = [row for row in sample if row[0] == "common"]
    assert sorted(row[1:3] for row in common_rows) == [
        (number, 500) for number in range(1, 21)
    ]
    assert len({row[3] for row in common_rows}) == 20
    assert (
        to_multiset(sample_per_stratum(df.repartition(3, "value"), "kind", 20, seed=1))
        == sample
    )
    assert to_multiset(sample_per_stratum(df, "kind", 20, seed=2)) != sample


def test_sampling_is_uniform_across_duplicate_and_unique_rows(spark):
    df = spark.range(30_000).selectExpr(
        "'all' AS kind", "if(id % 3 = 0, NULL, id) AS value"
    )
    values = [
        row.value for row in sample_per_stratum(df, "kind", 3000, seed=0).collect()
    ]
    unique_values = [value for value in values if value is not None]
    assert len(values) == 3000
    assert len(unique_values) == pytest.approx(2000, abs=100)
    assert sum(unique_values) / len(unique_values) == pytest.approx(15_000, abs=750)
