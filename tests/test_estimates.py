"""Test that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from orderloom.analytics import queries as analytics
from orderloom.analytics.delivery import QUANTILES
from orderloom.equivalent_sql import expand_sql_references, load_sql
from orderloom.reports import queries as reports
from orderloom.reports.kpis import KPI_SOURCES
from tests.support import collect_rows, run_reference_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_kpis_are_within_three_percent(spark, data_dir):
    (exact,) = run_reference_sql(data_dir, load_sql("dashboard_kpis"))
    assert dict(collect_rows(reports.approx_kpis(spark, data_dir))) == pytest.approx(
        dict(zip(KPI_SOURCES, exact)), rel=0.03, abs=2
    )


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    statement = """
        SELECT DISTINCT customer_state, year_month,
               count(*) OVER in_month,
               count(DISTINCT customer_unique_id) OVER in_month,
               count(DISTINCT customer_unique_id) OVER (PARTITION BY customer_state ORDER BY year_month)
        FROM ${purchases}
        WINDOW in_month AS (PARTITION BY customer_state, year_month)
    """
    exact = {
        row[:2]: row[2:]
        for row in run_reference_sql(data_dir, expand_sql_references(statement))
    }
    estimated = collect_rows(analytics.approx_active_customers(spark, data_dir))
    assert len(estimated) == len(exact)
    for state, month, order_count, *customer_counts in estimated:
        assert order_count == exact[state, month][0]
        assert customer_counts == pytest.approx(
            exact[state, month][1:], rel=0.05, abs=2
        )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    statement = """
        SELECT customer_state,
               list_sort(list(date_sub('second', order_purchase_timestamp, order_delivered_customer_date)))
        FROM ${purchases}
        WHERE order_delivered_customer_date IS NOT NULL
        GROUP BY customer_state
    """
    exact = dict(run_reference_sql(data_dir, expand_sql_references(statement)))
    estimated = collect_rows(analytics.approx_delivery_percentiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for state, count, *estimates in estimated:
        durations = exact[state]
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
