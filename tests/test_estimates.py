"""Validate sketches, audit sampling and fuzzy name matching against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from math import sqrt
from statistics import mean

import duckdb
import pytest

from forecourt import analytics, audits
from forecourt.analytics.summaries import estimate_reach_from_sketches
from forecourt.sales.sql import WITH_SALES
from forecourt.sources.schemas import SCHEMAS
from tests.support import create_df, is_one_edit_apart, to_sorted_rows, run_sql


@pytest.fixture(params=["sample", "messy"])
def tables(request):
    return request.getfixturevalue(request.param)


def collect_rows_by_key(tables, query: str) -> dict[tuple, tuple]:
    """Run a query and return its rows keyed by their first two columns."""
    return {
        row[:2]: row[2:]
        for row in to_sorted_rows(run_sql(tables.location.path, WITH_SALES + query))
    }


def test_fill_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = collect_rows_by_key(
        tables,
        """SELECT product_id, month_start, list_sort(list(quantity))
           FROM fuel GROUP BY product_id, ROLLUP (month_start)""",
    )
    estimates = to_sorted_rows(analytics.approx_fill_quantiles(spark, tables))
    assert len(estimates) == 6 * len(groups)
    for product, month, percentile, size, estimate in estimates:
        (quantities,) = groups[product, month]
        assert size == len(quantities) and estimate in quantities
        assert (
            bisect_left(quantities, estimate) <= (percentile / 100 + 0.005) * size + 1
        )
        assert (
            bisect_right(quantities, estimate) >= (percentile / 100 - 0.005) * size - 1
        )


def test_reach_is_within_five_percent_and_recomputable_from_sketches(
    spark, tables, tmp_path
):
    groups = collect_rows_by_key(
        tables,
        """SELECT product_id, month_start, count(*), count(DISTINCT sale_id),
                  count(DISTINCT attendant_id)
           FROM live WHERE product_id IS NOT NULL GROUP BY CUBE (product_id, month_start)""",
    )
    estimates = to_sorted_rows(analytics.approx_product_reach(spark, tables, tmp_path))
    assert len(estimates) == len(groups)
    for product, month, line_count, *approx_counts in estimates:
        expected_line_count, *exact_counts = groups[product, month]
        assert line_count == expected_line_count
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
    sketches = spark.read.parquet(str(tmp_path / "product_reach"))
    columns = ("product_id", "month_start", "line_count")
    assert to_sorted_rows(estimate_reach_from_sketches(sketches), *columns) == [
        row[:3] for row in estimates
    ]


def test_sample_is_uniform_within_each_stratum(spark, tables):
    strata = collect_rows_by_key(
        tables,
        """SELECT company_id, month_start, list(line_id ORDER BY line_id)
           FROM fuel WHERE quantity >= 20 GROUP BY ALL""",
    )
    sampled_rows = to_sorted_rows(audits.qualifying_line_sample(spark, tables))
    sample_sizes = {
        stratum: min(20, len(line_ids)) for stratum, (line_ids,) in strata.items()
    }
    assert Counter(row[1:3] for row in set(sampled_rows)) == sample_sizes
    relative_ranks = []
    for line_id, company, month, stratum_size, weight in sampled_rows:
        (line_ids,) = strata[company, month]
        assert (stratum_size, weight) == (
            len(line_ids),
            len(line_ids) / sample_sizes[company, month],
        )
        relative_ranks.append((line_ids.index(line_id) + 0.5) / stratum_size)
    assert abs(mean(relative_ranks) - 0.5) < 1 / sqrt(len(relative_ranks))


def test_sample_depends_on_seed_but_not_row_order(spark, messy):
    sampled_rows = to_sorted_rows(audits.qualifying_line_sample(spark, messy))
    shuffled = messy.replace(receipt_lines=messy.receipt_lines.repartition(5))
    assert (
        to_sorted_rows(audits.qualifying_line_sample(spark, shuffled)) == sampled_rows
    )
    assert (
        to_sorted_rows(audits.qualifying_line_sample(spark, messy, seed=1))
        != sampled_rows
    )


def test_similar_names_match_brute_force(spark, sample):
    # Synthetic names: exact duplicates, case, accent and spacing variants, typos and short names.
    names = ["Maria Souza"] * 3 + [
        "MARÍA  SOUZA ",
        "María Sousa",
        "aria Souza",
        None,
        "",
    ]
    names += [
        "Ana Lima",
        "Ana Lim",
        "Ana Limas",
        "x" * 300,
        "x" * 150 + "y" + "x" * 150,
    ]
    extra_rows = [(-number, name) for number, name in enumerate(names, start=1)]
    people = sample.people.union(
        create_df(spark, SCHEMAS["people"].toDDL(), extra_rows)
    )

    normalize_sql = (
        r"trim(regexp_replace(lower(strip_accents(person_name)), '\s+', ' ', 'g'), ' ')"
    )
    normalized_people = duckdb.from_arrow(people.toArrow()).select(
        f"*, {normalize_sql} AS folded"
    )
    pairs = combinations(
        sorted(normalized_people.filter("len(folded) >= 8").fetchall()), 2
    )
    expected = [
        (a, b, int(normalized_a != normalized_b), name_a == name_b)
        for (a, name_a, normalized_a), (b, name_b, normalized_b) in pairs
        if normalized_a == normalized_b or is_one_edit_apart(normalized_a, normalized_b)
    ]
    assert (
        to_sorted_rows(
            audits.similar_person_names(spark, sample.replace(people=people))
        )
        == expected
    )
