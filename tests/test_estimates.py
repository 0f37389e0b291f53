"""Test the error bounds of approximate reports and backtest estimates against actuals."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from claimflow.analytics import queries
from tests.compare import assert_same_rows, run_sql
from tests.rows import claim, values, write_data_dir
from tests.test_operators import exact_page_rank


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_members_within_three_percent(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT
            ['SPECIALITY_MONTH', 'SPECIALITY', 'MONTH', 'ALL']
                [grouping(speciality, claim_month) + 1],
            speciality, claim_month, count(*), count(DISTINCT member_id)
        FROM ${claims_with_speciality} GROUP BY CUBE (speciality, claim_month) HAVING count(*) > 0
        """,
        data_dir,
    ).fetchall()
    estimates = queries.approx_distinct_members(spark, data_dir).collect()
    expected = pytest.approx({row[:4]: row[4] for row in exact_rows}, rel=0.03, abs=1)
    assert {row[:4]: row[4] for row in estimates} == expected


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT grouping(diagnosis) = 1, diagnosis, list(amount ORDER BY amount)
        FROM ${current_claims} WHERE amount IS NOT NULL
        GROUP BY ROLLUP (diagnosis) HAVING count(*) > 0
        """,
        data_dir,
    ).fetchall()
    estimates = {
        row[:2]: row
        for row in queries.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for is_total, diagnosis, amounts in exact_rows:
        row, count = estimates[is_total, diagnosis], len(amounts)
        assert (row.claims, row.min_amount, row.max_amount) == (
            count,
            amounts[0],
            amounts[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_heavy_hitters_match_exact_values_above_frequency_threshold(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT name, value, count(*) AS found, (SELECT count(*) FROM claim_loads) AS total
        FROM (
            UNPIVOT (
                SELECT COLUMNS('^(provider_id|member_id|diagnosis)$')::VARCHAR FROM claim_loads
            )
            ON COLUMNS(*)
        )
        GROUP BY name, value HAVING found * 500 >= total
        """,
        data_dir,
    ).fetchall()
    assert_same_rows(
        queries.approx_heavy_hitters(spark, data_dir).collect(), exact_rows
    )


def test_provider_flow_rank_within_one_percent_of_exact_page_rank(spark, data_dir):
    edges = run_sql("FROM ${member_moves}", data_dir).fetchall()
    in_weights, out_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    exact = exact_page_rank(edges) if edges else {}
    expected = {
        (node, in_weights[node], out_weights[node]): score
        for node, score in exact.items()
    }
    ranks = queries.provider_flow_rank(spark, data_dir).collect()
    assert {row[:3]: row.score for row in ranks} == pytest.approx(expected, rel=0.01)


def test_reserve_backtest_compares_point_in_time_reserve_to_later_payments(
    spark, tmp_path
):
    def claim_load(claim_id, claimed, adjudicated, amount, loaded=None, **columns):
        dates = {"claim_ts": f"2025-{claimed}", "adjudicated_ts": f"2025-{adjudicated}"}
        return claim(
            claim_id,
            f"2025-{loaded or adjudicated}",
            paid_amt=amount,
            **dates,
            **columns,
        )

    # March's cumulative paid grew 50% in its second month, so April's 200 implies a reserve of 100.
    loads = [
        claim_load("march", "03-01", "03-05", 100.0),
        *[claim_load("march, slow", "03-20", "04-05", 50.0)] * 2,
        claim_load(
            "march, slow", "03-20", "04-05", 0.0, loaded="06-01", status="DENIED"
        ),
        claim_load("april", "04-01", "04-05", 200.0),
        claim_load("april, unknown", "04-01", "04-05", None),
        claim_load("april, slow", "04-20", "05-05", 90.0),
        claim_load("april, filed late", "04-02", "04-03", 40.0, loaded="05-01"),
        claim_load("april, after the check", "04-02", "11-01", 7.0),
        claim_load("may", "05-02", "05-03", 1.0),
    ]
    result_df = queries.reserve_backtest(
        spark, write_data_dir(tmp_path, claim_loads=loads)
    )
    assert values(result_df, "month(claim_month)", "* EXCEPT (claim_month)") == [
        (3, 150.0, 0.0, -50.0, 50.0),
        (4, 200.0, 100.0, 130.0, -30.0),
    ]
