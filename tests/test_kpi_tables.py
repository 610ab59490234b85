"""Each KPI query against its expected-result SQL, on clean-ish and odd tables."""

from __future__ import annotations

import pytest

from comptoir.operators import cleaning, customers, growth, revenue
from comptoir.plans import kpis, silver
from tests.conftest import assert_same_rows

CASES = [
    (silver.silver_achats, cleaning.SILVER_ACHATS_SQL),
    (silver.silver_clients, cleaning.SILVER_CLIENTS_SQL),
    (silver.quarantine_achats, cleaning.QUARANTINE_ACHATS_SQL),
    (silver.quarantine_clients, cleaning.QUARANTINE_CLIENTS_SQL),
    (silver.strict_date_validation, cleaning.STRICT_DATE_VALIDATION_SQL),
    (kpis.achats_with_country, revenue.ACHATS_WITH_COUNTRY_SQL),
    (kpis.revenue_day_country_base, revenue.REVENUE_DAY_COUNTRY_BASE_SQL),
    (kpis.ca_by_year, revenue.CA_BY_YEAR_SQL),
    (kpis.ca_by_month, revenue.CA_BY_MONTH_SQL),
    (kpis.ca_by_week, revenue.CA_BY_WEEK_SQL),
    (kpis.ca_by_day, revenue.CA_BY_DAY_SQL),
    (kpis.ca_by_year_country, revenue.CA_BY_YEAR_COUNTRY_SQL),
    (kpis.ca_by_month_country, revenue.CA_BY_MONTH_COUNTRY_SQL),
    (kpis.ca_by_week_country, revenue.CA_BY_WEEK_COUNTRY_SQL),
    (kpis.ca_by_day_country, revenue.CA_BY_DAY_COUNTRY_SQL),
    (kpis.ca_growth_by_year, growth.CA_GROWTH_BY_YEAR_SQL),
    (kpis.ca_growth_by_month, growth.CA_GROWTH_BY_MONTH_SQL),
    (kpis.ca_growth_by_week, growth.CA_GROWTH_BY_WEEK_SQL),
    (kpis.ca_growth_by_day, growth.CA_GROWTH_BY_DAY_SQL),
    (kpis.ca_growth_by_month_country, growth.CA_GROWTH_BY_MONTH_COUNTRY_SQL),
    (kpis.clients_by_year, customers.CLIENTS_BY_YEAR_SQL),
    (kpis.clients_by_month, customers.CLIENTS_BY_MONTH_SQL),
    (kpis.clients_by_week, customers.CLIENTS_BY_WEEK_SQL),
    (kpis.clients_by_day, customers.CLIENTS_BY_DAY_SQL),
    (kpis.clients_by_year_country, customers.CLIENTS_BY_YEAR_COUNTRY_SQL),
    (kpis.clients_growth_by_year, growth.CLIENTS_GROWTH_BY_YEAR_SQL),
    (kpis.clients_growth_per_country, growth.CLIENTS_GROWTH_PER_COUNTRY_SQL),
    (kpis.distribution_global, revenue.DISTRIBUTION_GLOBAL_SQL),
    (kpis.revenue_reconciliation, revenue.REVENUE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_result_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
