"""Each banking job against its plain SQL statement, run by DuckDB over the
same source files: the small tables and the odd tables (NULL keys and dates,
repeated rows, padded and lower-case ids, annotated identifiers)."""

from __future__ import annotations

import pytest

from historize.plans import lake_jobs, load_log, normalised, reference_sql, reference_sql_names, reports

from sqlcheck import assert_same_rows, sf_dir

JOBS = {
    "account_observations_bucketed": lake_jobs.bucketed_account_observations,
    "bridge_person_account_build": lake_jobs.gold_bridge,
    "curate_account_details": lake_jobs.curated_account_details,
    "curate_accounts": lake_jobs.curated_accounts,
    "curate_person_iden": lake_jobs.curated_person_iden,
    "curate_person_links": lake_jobs.curated_person_links,
    "curate_person_profile": lake_jobs.curated_person_profile,
    "curate_rejects": lake_jobs.curated_rejects,
    "dim_account_asof_aligned": lake_jobs.aligned_account_history,
    "dim_account_changes": lake_jobs.account_change_log,
    "dim_account_build": lake_jobs.gold_dim_account,
    "dim_account_valid_at": lake_jobs.account_versions_on,
    "dim_person_build": lake_jobs.gold_dim_person,
    "dim_person_iden_build": lake_jobs.gold_dim_person_iden,
    "dim_person_valid_at": lake_jobs.person_versions_on,
    "entity_account": normalised.account_entity,
    "entity_account_details": normalised.account_details_entity,
    "entity_person": normalised.person_entity,
    "entity_person_account": normalised.person_account_entity,
    "entity_person_iden": normalised.person_iden_entity,
    "entity_person_profile": normalised.person_profile_entity,
    "fact_account_snapshot_build": lake_jobs.gold_fact,
    "iden_unmatched": lake_jobs.unmatched_identifiers,
    "account_portfolio_monthly": reports.monthly_portfolio,
    "lake_load_metrics": load_log.load_audited,
    "person_account_history": reports.holdings_over_time,
    "person_accounts_on_date": lake_jobs.holders_on_date,
    "person_identifiers_current": lake_jobs.current_person_identifiers,
}


def test_every_statement_has_a_job():
    assert sorted(JOBS) == reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    source_dir = sf_dir(folder)
    assert_same_rows(JOBS[name](spark, source_dir), source_dir, reference_sql(name))
