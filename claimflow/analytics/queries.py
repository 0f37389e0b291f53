"""Analytics report queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimflow.analytics import (
    cost,
    integrity,
    lifecycle,
    members,
    network,
    providers,
    reserving,
    screening,
    sketches,
)
from claimflow.models.staging import read_claims, read_members, read_providers
from claimflow.sources.inputs import read_input, read_terminations
from claimflow.sources.scratch import create_scratch_dir
from claimflow.sources.table import Table

REPORT_DATE = date(2025, 11, 1)


def monthly_cost_by_speciality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim volume, amounts and payment ratio by month and provider speciality."""
    return cost.cost_by_speciality(
        read_claims(spark, data_dir), read_providers(spark, data_dir)
    )


def payment_ratio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume and payment ratio by year, member state, status and value bucket."""
    return cost.payment_cube(
        read_claims(spark, data_dir), read_members(spark, data_dir)
    )


def claims_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily claims time series with rolling metrics and active members."""
    return cost.daily_trend(read_claims(spark, data_dir))


def diagnosis_cost_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly payments per diagnosis month over month and year over year."""
    return cost.diagnosis_growth(read_claims(spark, data_dir))


def top_diagnoses_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five diagnoses by cost for each member state."""
    return cost.top_diagnoses(
        read_claims(spark, data_dir), read_members(spark, data_dir)
    )


def cost_trend_drivers(
    spark: SparkSession, data_dir: str, until: date = REPORT_DATE, months: int = 6
) -> DataFrame:
    """Decompose each diagnosis's year-over-year cost change into volume, mix and price effects."""
    return cost.trend_drivers(read_claims(spark, data_dir), until, months)


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive payments, adjustments and reversals per claim and provider from the load history."""
    return reserving.payment_postings(read_input(spark, data_dir, "claim_loads"))


def monthly_restatement(
    spark: SparkSession, data_dir: str, reported_on: date = date(2025, 7, 1)
) -> DataFrame:
    """Report how late filings and corrections changed monthly totals since ``reported_on``."""
    return reserving.restatement(
        read_input(spark, data_dir, "claim_loads"), reported_on
    )


def payment_lag_triangle(
    spark: SparkSession, data_dir: str, valued_on: date = REPORT_DATE
) -> DataFrame:
    """Aggregate paid amounts by claim month and adjudication lag in months."""
    return reserving.payment_triangle(read_claims(spark, data_dir), valued_on)


def claims_reserve_estimate(
    spark: SparkSession, data_dir: str, valued_on: date = REPORT_DATE
) -> DataFrame:
    """Estimate the outstanding reserve for each claim month with the chain-ladder method."""
    return reserving.chain_ladder(payment_lag_triangle(spark, data_dir, valued_on))


def reserve_backtest(
    spark: SparkSession,
    data_dir: str,
    valued_on: date = date(2025, 5, 1),
    checked_on: date = REPORT_DATE,
) -> DataFrame:
    """Compare reserves estimated as of a past date with subsequent payments."""
    loads = read_input(spark, data_dir, "claim_loads")
    return reserving.reserve_run_off(loads, valued_on, checked_on)


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each status transition and the time spent in the prior status."""
    return lifecycle.status_transitions(read_input(spark, data_dir, "claim_loads"))


def claim_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each claim's filing delay, status history, first decision and reversals."""
    return lifecycle.claim_lifecycles(read_input(spark, data_dir, "claim_loads"))


def pending_claims_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate pending claims and outstanding amounts by provider and claim age."""
    return lifecycle.pending_backlog(read_claims(spark, data_dir), report_date)


def pending_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pending claim inventory after each load, with inflows and outflows."""
    return lifecycle.inventory_roll_forward(read_input(spark, data_dir, "claim_loads"))


def turnaround_survival(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the survival curve of days to decision, treating pending claims as censored."""
    claims = read_claims(spark, data_dir)
    return lifecycle.decision_survival(
        claims, read_providers(spark, data_dir), report_date
    )


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark provider volume, payments, refusal rate and turnaround within each speciality."""
    return providers.scorecard(
        read_claims(spark, data_dir), read_providers(spark, data_dir)
    )


def provider_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each provider's rolling three-month turnaround risk flag and when it changes."""
    return providers.risk_trend(read_claims(spark, data_dir))


def provider_billing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a provider's claim volume spiked above its historical baseline."""
    return providers.billing_spikes(read_claims(spark, data_dir))


def provider_case_mix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's billed amounts with other providers' for the same diagnoses."""
    return providers.case_mix_index(read_claims(spark, data_dir))


def turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact turnaround percentiles and the slow-decision rate by speciality and quarter."""
    claims = read_claims(spark, data_dir)
    return providers.turnaround_percentiles(claims, read_providers(spark, data_dir))


def member_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each member's claims, visit days, providers, spend and main diagnosis."""
    return members.utilization(
        read_claims(spark, data_dir), read_members(spark, data_dir)
    )


def member_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each member to a primary provider and measure continuity of care."""
    return members.attribute_members_to_providers(read_claims(spark, data_dir))


def paid_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and claims per enrolled member per month (PMPM), by state and age band."""
    loads = read_input(spark, data_dir, "member_loads")
    return members.per_member_month(read_claims(spark, data_dir), loads)


def member_cohort_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claimant counts and cost for each enrolment cohort in each subsequent quarter."""
    return members.cohort_utilization(
        read_claims(spark, data_dir), read_members(spark, data_dir)
    )


def enrolment_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and departed members for each member extract."""
    return members.enrolment_movements(read_input(spark, data_dir, "member_loads"))


def member_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total payments that goes to the top N percent of members by cost."""
    return members.cost_concentration(read_claims(spark, data_dir))


def high_cost_member_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the claim that first takes a member's YTD payments to the high-value threshold."""
    return members.threshold_crossings(read_claims(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claims into episodes of care per member and diagnosis, with duration and cost."""
    return members.episodes(read_claims(spark, data_dir))


def duplicate_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that bill the same service again under a different ID within three days."""
    return screening.find_duplicate_billings(read_claims(spark, data_dir))


def claims_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims dated outside their member's or provider's coverage periods."""

    def read_coverage_periods(entity: str) -> DataFrame:
        loads = read_input(spark, data_dir, f"{entity}_loads")
        return integrity.coverage_periods(
            loads, read_terminations(spark, data_dir, entity), f"{entity}_id"
        )

    claims = read_claims(spark, data_dir)
    return integrity.uncovered_claims(
        claims, read_coverage_periods("member"), read_coverage_periods("provider")
    )


def overpayment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recoverable amounts for claims paid despite refusal, twice or above the bill."""
    return integrity.overpayments(read_claims(spark, data_dir))


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose billed amount is a high outlier for their diagnosis."""
    return screening.find_amount_outliers(read_claims(spark, data_dir))


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace resubmitted claims back through earlier refusals to the original claim."""
    return screening.find_resubmission_chains(read_claims(spark, data_dir))


def member_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of member IDs that likely belong to the same person."""
    return screening.find_duplicate_members(read_members(spark, data_dir))


def diagnosis_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four diagnoses that co-occur in members."""
    return screening.frequent_diagnosis_sets(read_claims(spark, data_dir))


def claims_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample for manual audit, oversampling high-value claims."""
    return screening.audit_sample(read_claims(spark, data_dir))


def provider_shared_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of providers that bill for the same members and measure their overlap."""
    return network.shared_members(read_claims(spark, data_dir))


def provider_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers that are connected by high member overlap."""
    return network.provider_groups(read_claims(spark, data_dir))


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank in the graph of member flows between providers."""
    return network.provider_pagerank(read_claims(spark, data_dir))


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a member sketch per speciality and month, and estimate distinct members from them."""
    table = Table(spark, create_scratch_dir(spark, "member_sketches"))
    claims = read_claims(spark, data_dir)
    table.overwrite(sketches.member_sketches(claims, read_providers(spark, data_dir)))
    return sketches.distinct_member_estimates(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of billed amounts, per diagnosis and overall."""
    return sketches.amount_quantiles(read_claims(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers, members and diagnoses that each appear in at least 0.2% of ingested rows."""
    loads = read_input(spark, data_dir, "claim_loads")
    return sketches.heavy_hitters(loads, ("provider_id", "member_id", "diagnosis"))
