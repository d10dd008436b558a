"""Compare every batch job that has an exact, deterministic result with its brute-force reference SQL."""

from __future__ import annotations

import re

import pytest

from tests.comparing import assert_matches_sql
from toolcast.plans.devices import opportunities, ownership, releases, typos
from toolcast.plans.devices import sql as devices_sql
from toolcast.plans.features import (
    candidates,
    loyalty,
    loyalty_history,
    model_input,
    monthly,
    serials,
    stages,
    yearly,
)
from toolcast.plans.features import sql as features_sql
from toolcast.plans.identity import parties
from toolcast.plans.identity import shops as head_shops
from toolcast.plans.identity import sql as identity_sql
from toolcast.plans.insights import forecast, sales, shops, upgrades
from toolcast.plans.insights import sql as insights_sql
from toolcast.plans.orders import buyers, lines, load
from toolcast.plans.orders import sql as orders_sql
from toolcast.plans.quality import balance, completeness, drift, keys
from toolcast.plans.quality import orders as order_checks
from toolcast.plans.quality import sql as quality_sql

EXPECTED_SQL_BY_JOB = {
    load.order_ledger_reload: orders_sql.RELOADED_LEDGER,
    load.serial_guess_update: orders_sql.BEST_KNOWN_SERIALS,
    lines.order_lines_denormalise: orders_sql.FLAT_ORDER_LINES,
    lines.order_serial_clean: orders_sql.CLEANED_SERIALS,
    buyers.order_buyer_profile: orders_sql.BUYER_PROFILES,
    buyers.order_first_purchase_gap: orders_sql.FIRST_PURCHASE_GAPS,
    opportunities.opportunity_refresh: devices_sql.CLASSIFIED_OPPORTUNITIES,
    opportunities.opportunity_owner_match: devices_sql.OPPORTUNITY_OWNERS,
    releases.device_release_refresh: devices_sql.LATEST_DEVICE_RELEASES,
    releases.device_update_events: devices_sql.UPDATE_EVENTS,
    releases.release_adoption_curve: devices_sql.RELEASE_ADOPTION,
    releases.lapsed_software_devices: devices_sql.RELEASES_BEHIND,
    ownership.device_ownership_periods: devices_sql.OWNERSHIP_PERIODS,
    ownership.update_owner_attribution: devices_sql.UPDATE_OWNERS,
    ownership.trade_in_chains: devices_sql.TRADE_IN_CHAINS,
    typos.serial_typo_match: devices_sql.NEAREST_SERIALS,
    loyalty.shop_loyalty_refresh: features_sql.SHOP_LOYALTY,
    loyalty.snapshot_loyalty_attach: features_sql.SNAPSHOT_LOYALTY,
    loyalty_history.shop_loyalty_as_of: features_sql.LOYALTY_AS_OF,
    monthly.monthly_features_create: features_sql.MONTHLY_SNAPSHOTS,
    monthly.product_line_matrix: features_sql.MONTHLY_SPEND_CELLS,
    monthly.shop_technician_matrix: features_sql.MONTHLY_TECHNICIAN_COUNTS,
    serials.serial_features_refresh: features_sql.SERIAL_FEATURES,
    model_input.model_input_table: features_sql.MODEL_INPUTS,
    candidates.device_purchase_sequence: features_sql.PURCHASE_SEQUENCE,
    candidates.yearly_negatives_carry_forward: features_sql.YEARLY_NEGATIVES,
    yearly.yearly_features_create: features_sql.YEARLY_EXAMPLES,
    yearly.yearly_product_line_matrix: features_sql.YEARLY_SPEND_CELLS,
    yearly.yearly_shop_technician_matrix: features_sql.YEARLY_TECHNICIAN_COUNTS,
    drift.feature_drift_report: quality_sql.FEATURE_DRIFT,
    order_checks.order_line_quarantine: quality_sql.LINE_VALIDATION_RESULTS,
    order_checks.pseudo_customer_screen: quality_sql.PSEUDO_CUSTOMERS,
    order_checks.party_link_audit: quality_sql.PARTY_LINK_STATUS,
    order_checks.late_order_audit: quality_sql.LATE_ORDERS,
    completeness.ledger_null_report: quality_sql.LEDGER_NULLS,
    completeness.serial_match_coverage: quality_sql.SERIAL_COVERAGE,
    completeness.export_ledger_reconciliation: quality_sql.FIRST_YEARS_COMPARED,
    balance.monthly_label_balance: quality_sql.MONTHLY_LABEL_BALANCE,
    balance.yearly_label_balance: quality_sql.YEARLY_LABEL_BALANCE,
    upgrades.model_upgrade_transitions: insights_sql.MODEL_TRANSITIONS,
    upgrades.upgrade_survival_curve: insights_sql.SURVIVAL_CURVE,
    upgrades.upgrade_rate_by_device_age: insights_sql.RATES_BY_DEVICE_AGE,
    upgrades.upgrade_rule_evaluation: insights_sql.REPLACEMENT_RULE_SCORES,
    shops.technician_shop_spells: insights_sql.SHOP_SPELLS,
    shops.shop_peer_purchases: insights_sql.PEER_PURCHASES,
    sales.franchise_sales_rollup: insights_sql.SALES_ROLLUP,
    sales.upgrade_call_list: insights_sql.CALL_LIST,
    forecast.installed_base_forecast: insights_sql.INSTALLED_BASE,
    parties.party_identity_clusters: identity_sql.PARTY_CLUSTERS,
    head_shops.account_shop_roots: identity_sql.SHOP_ROOTS,
    stages.monthly_snapshot: features_sql.SNAPSHOTS_WITH_NEXT_PURCHASE,
    stages.spend_by_line_quarter: features_sql.SPEND_OF_ALL_CUSTOMERS,
    stages.active_techs_per_shop: features_sql.TECHNICIANS_OF_ALL_SHOPS,
    stages.yearly_training_set: features_sql.DATED_YEARLY_EXAMPLES,
    serials.yearly_serial_features_refresh: features_sql.YEARLY_SERIAL_FEATURES,
    buyers.first_purchase_year: orders_sql.FIRST_PURCHASE_YEARS,
    typos.serial_guess_proposals: devices_sql.PROPOSED_GUESSES,
    balance.upgrade_label_audit: quality_sql.POSITIVES_BY_CAUSE,
    keys.ledger_hot_keys: quality_sql.MOST_FREQUENT_KEYS,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_reference_sql_without_cross_joins_or_python_udfs(
    spark, data_dir, job
):
    result = job(spark, data_dir)
    assert_matches_sql(result, data_dir, EXPECTED_SQL_BY_JOB[job])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        result._jdf.queryExecution().toString(),
    )


@parametrize_jobs
def test_job_handles_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, EXPECTED_SQL_BY_JOB[job])
