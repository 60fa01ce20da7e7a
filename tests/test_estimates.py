"""Check that approximate results stay within their documented error bounds."""

import pandas as pd
import pytest

from claimloom.analytics import queries
from claimloom.quality.queries import approx_quality_metrics
from claimloom.schema import ID_COLUMNS
from claimloom.sources.tables import table_path


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def claims(data_dir):
    return pd.read_parquet(table_path(data_dir, "claims"))


def assert_near_quantile(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_distinct_id_counts(spark, data_dir, claims):
    exact_counts = {
        f"{name}_unique_count": claims[name].nunique() for name in ID_COLUMNS
    }
    assert dict(approx_quality_metrics(spark, data_dir).collect()) == pytest.approx(
        exact_counts, rel=0.03
    )


def test_approx_members_per_provider_and_quarter(spark, data_dir, claims):
    quarters = pd.PeriodIndex(claims.service_date, freq="Q").strftime("%Y-Q%q")
    rollup_pdf = pd.concat(
        [claims.assign(quarter=quarters), claims.assign(quarter="all")]
    )
    grouped_members = rollup_pdf.groupby(["provider_id", "quarter"]).member_id
    rows = queries.approx_provider_attribution(spark, data_dir).collect()
    assert {
        row[:2]: row.claim_count for row in rows
    } == grouped_members.size().to_dict()
    estimates = {row[:2]: row.members_estimate for row in rows}
    assert estimates == pytest.approx(grouped_members.nunique().to_dict(), rel=0.05)


def test_approx_service_cost_quantiles(spark, data_dir, claims):
    amounts_by_code = dict(list(claims.groupby("service_code").allowed_amount))
    rows = queries.approx_service_cost_quantiles(spark, data_dir).collect()
    assert {row.service_code: row.claim_count for row in rows} == {
        code: len(values) for code, values in amounts_by_code.items()
    }
    for code, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(amounts_by_code[code], estimate, quantile)


def test_approx_utilization_tiers(spark, data_dir, claims):
    tiers_pdf = (
        queries.approx_utilization_tiers(spark, data_dir)
        .toPandas()
        .set_index("member_id")
    )
    totals = tiers_pdf.total_allowed
    exact_totals = claims.groupby("member_id").allowed_amount.sum()
    assert totals.to_dict() == pytest.approx(exact_totals.to_dict())
    (low_cutoff,), (medium_cutoff,) = (
        tiers_pdf.low_cut.unique(),
        tiers_pdf.medium_cut.unique(),
    )
    assert_near_quantile(totals, low_cutoff, 0.33)
    assert_near_quantile(totals, medium_cutoff, 0.66)
    expected = [
        "low" if cost <= low_cutoff else "medium" if cost <= medium_cutoff else "high"
        for cost in totals
    ]
    assert list(tiers_pdf.utilization_tier) == expected


def test_approx_queries_handle_empty_input(spark, empty_dir):
    assert [
        row.estimate for row in approx_quality_metrics(spark, empty_dir).collect()
    ] == [0] * 4
    assert queries.approx_utilization_tiers(spark, empty_dir).isEmpty()
    assert queries.approx_provider_attribution(spark, empty_dir).isEmpty()
