"""Boundary tests for each report, using small synthetic inputs and hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pytest

from claimflow.analytics import (
    cost,
    integrity,
    lifecycle,
    members,
    providers,
    reserving,
)
from claimflow.quality import loads as load_checks
from claimflow.quality import preview
from tests.compare import assert_same_rows
from tests.rows import at, claim, input_frame, member, provider

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))

_claim_ids = count(1_000)


def make_claim(day: str | None = "2025-03-01", **columns) -> dict:
    """Build a claim for the given day with an auto-incrementing ID."""
    return claim(str(next(_claim_ids)), claim_ts=day, **columns)


def decided_after(days: int, day: str = "2025-03-01", **columns) -> dict:
    return make_claim(day, adjudicated_ts=at(day) + timedelta(days=days), **columns)


def assert_report_rows(report, *expected_rows) -> None:
    assert_same_rows(report.collect(), expected_rows)


@pytest.fixture
def claims(spark):
    return partial(input_frame, spark, "claim_loads")


@pytest.fixture
def people(spark):
    return partial(input_frame, spark, "member_loads")


@pytest.fixture
def practices(spark):
    return partial(input_frame, spark, "provider_loads")


class TestCost:
    def test_by_speciality(self, claims, practices):
        claims_df = claims(
            make_claim(amount=50_000.0, paid_amt=30.0),
            make_claim("2025-03-31 23:59", amount=49_999.99, paid_amt=None),
            make_claim(provider_id=99, amount=0.0, paid_amt=10.0),
            make_claim(None, amount=1e30, paid_amt=0.0),
        )
        assert_report_rows(
            cost.cost_by_speciality(claims_df, practices(provider(10))),
            (MAR, "Imaging", 2, 1, 1, 99_999.99, 30.0, 30 / 99_999.99, 0.75),
            (MAR, None, 1, 1, 0, 0.0, 10.0, None, 0.25),
            (None, "Imaging", 1, 1, 1, 1e30, 0.0, 0.0, None),
        )

    def test_cube_counts_distinct_members_and_distinguishes_subtotals_from_nulls(
        self, claims, people
    ):
        claims_df = claims(
            make_claim(),
            make_claim(status=None),
            make_claim("2024-01-01", member_id=2, amount=200.0),
        )
        assert_report_rows(
            cost.payment_cube(claims_df, people(member(1))).where(
                "rolled_up IN (11, 13, 15)"
            ),
            (15, None, None, None, None, 3, 2, 400.0, 240.0, 0.6),
            (13, None, None, "PAID", None, 2, 2, 300.0, 160.0, 160 / 300),
            (13, None, None, None, None, 1, 1, 100.0, 80.0, 0.8),
            (11, None, "AV", None, None, 2, 1, 200.0, 160.0, 0.8),
            (11, None, None, None, None, 1, 1, 200.0, 80.0, 0.4),
        )

    def test_daily_trend_uses_28_day_rolling_window(self, claims):
        report = cost.daily_trend(
            claims(make_claim("2024-12-31"), make_claim("2025-01-29", paid_amt=5.0))
        )
        assert report.count() == 30
        assert_report_rows(
            report.where("day(claim_date) IN (31, 1, 27, 28, 29)"),
            (date(2024, 12, 31), 1, 80.0, 1.0, 80.0, 1, 80.0),
            (JAN, 0, 0.0, 0.5, 80.0, 1, 0.0),
            (date(2025, 1, 27), 0, 0.0, 0.0, 80.0, 1, 0.0),
            (date(2025, 1, 28), 0, 0.0, 0.0, 0.0, 0, 0.0),
            (date(2025, 1, 29), 1, 5.0, 1 / 7, 5.0, 1, 5.0),
        )

    def test_growth_compares_calendar_months(self, claims):
        paid_by_day = {"2024-02-29": 10.0, "2025-01-31": 0.0, "2025-02-01": 30.0}
        assert_report_rows(
            cost.diagnosis_growth(
                claims(
                    *[
                        make_claim(day, paid_amt=paid)
                        for day, paid in paid_by_day.items()
                    ]
                )
            ),
            ("A1", date(2024, 2, 1), 1, 10.0, None, None, None, None),
            ("A1", JAN, 1, 0.0, None, None, None, None),
            ("A1", FEB, 1, 30.0, 0.0, 10.0, None, 3.0),
        )

    def test_top_diagnoses_break_ties_by_name(self, claims, people):
        paid_by_diagnosis = {"B": 40.0, "A": 40.0, "C": 20.0, None: 900.0}
        claims_df = claims(
            *[
                make_claim(diagnosis=code, paid_amt=amount)
                for code, amount in paid_by_diagnosis.items()
            ]
        )
        report = cost.top_diagnoses(claims_df, people(member(1)), per_state=2)
        assert_report_rows(
            report, ("AV", 1, "A", 1, 40.0, 0.4), ("AV", 2, "B", 1, 40.0, 0.4)
        )

    def test_trend_effects_sum_to_total_change(self, claims):
        baseline_claim = make_claim("2024-01-01", paid_amt=10.0)
        current_claims = [
            make_claim("2025-01-01", paid_amt=15.0),
            make_claim("2025-06-30", paid_amt=15.0),
        ]
        claims_df = claims(
            baseline_claim,
            *current_claims,
            make_claim(diagnosis="NEW", paid_amt=7.0),
            make_claim("2025-07-01"),
        )
        assert_report_rows(
            cost.trend_drivers(claims_df, date(2025, 7, 1)),
            ("A1", 1, 10.0, 2, 30.0, 20.0, -10.0, 10.0),
            ("NEW", 0, 0.0, 1, 7.0, 0.0, 7.0, 0.0),
        )


class TestMembers:
    def test_utilization_includes_members_without_claims(self, claims, people):
        claims_df = claims(
            make_claim(diagnosis="B"),
            make_claim("2025-03-01 23:00", provider_id=None, amount=None),
            make_claim("2025-03-11", diagnosis=None, provider_id=11),
            make_claim(member_id=99),
        )
        assert_report_rows(
            members.utilization(claims_df, people(member(1), member(2))),
            (1, 3, 2, 2, 200.0, 240.0, date(2025, 3, 11), 10, "A1"),
            (2, 0, 0, 0, 0.0, 0.0, None, None, None),
        )

    def test_attribution_breaks_ties_by_most_recent_visit(self, claims):
        visits = [
            make_claim(),
            make_claim("2025-04-01"),
            make_claim(provider_id=11),
            make_claim(provider_id=11),
        ]
        claims_df = claims(
            *visits, make_claim(provider_id=None), make_claim(member_id=2)
        )
        assert_report_rows(
            members.attribute_members_to_providers(claims_df),
            (1, 10, 4, 2, 0.5, 1 / 3),
            (2, 10, 1, 1, 1.0, None),
        )

    def test_roster_stays_effective_until_next_roster(self, claims, people):
        rosters_df = people(
            member(1, age=17), member(2, age=17), member(1, "2025-03-31", age=18)
        )
        assert_report_rows(
            members.per_member_month(
                claims(make_claim("2025-02-28"), make_claim(member_id=2)), rosters_df
            ),
            (JAN, "AV", "0-17", 2, 0, 0.0, 0.0, 0.0),
            (FEB, "AV", "0-17", 2, 1, 80.0, 40.0, 500.0),
            (MAR, "AV", "18-44", 1, 0, 0.0, 0.0, 0.0),
        )

    def test_cohorts_count_calendar_quarters_since_join_date(self, claims, people):
        cohort_df = people(
            *[member(member_id, join_ts="2025-03-31") for member_id in (1, 2)]
        )
        claims_df = claims(
            make_claim("2024-12-31"),
            make_claim("2025-01-01"),
            make_claim("2025-04-01"),
            make_claim("2025-06-30"),
        )
        report = members.cohort_utilization(claims_df, cohort_df)
        assert_report_rows(
            report, (JAN, 0, 2, 1, 1, 80.0, 0.5), (JAN, 1, 2, 1, 2, 160.0, 0.5)
        )

    def test_concentration_rounds_ranks_up_to_whole_percentiles(self, claims):
        claims_df = claims(
            *[
                make_claim(member_id=n, paid_amt=paid)
                for n, paid in enumerate([10.0, 70.0, 20.0])
            ]
        )
        assert_report_rows(
            members.cost_concentration(claims_df),
            (34, 1, 70.0, 70.0, 0.7),
            (67, 1, 20.0, 20.0, 0.9),
            (100, 1, 10.0, 10.0, 1.0),
        )

    def test_threshold_crossing_uses_exact_year_to_date_total(self, claims):
        paid_by_day = {
            "2024-12-31": 49_999.99,
            "2025-01-01": 49_999.9,
            "2025-01-02": 0.1,
            "2025-01-03": -5.0,
        }
        claims_df = claims(
            *[
                claim(day, claim_ts=day, paid_amt=amount)
                for day, amount in paid_by_day.items()
            ]
        )
        expected = (1, 2025, "2025-01-02", at("2025-01-02"), 2, 50_000.0, 49_995.0)
        assert_report_rows(members.threshold_crossings(claims_df), expected)

    def test_new_episode_starts_only_when_gap_exceeds_30_days(self, claims):
        claims_df = claims(
            make_claim("2025-01-01"),
            make_claim("2025-01-31", provider_id=11),
            make_claim("2025-03-03"),
        )
        assert_report_rows(
            members.episodes(claims_df),
            (1, "A1", JAN, date(2025, 1, 31), 2, 2, 200.0, 160.0),
            (1, "A1", date(2025, 3, 3), date(2025, 3, 3), 1, 1, 100.0, 80.0),
        )

    def test_enrolment_distinguishes_returning_from_new_members(self, people):
        extracts = {
            "2025-01-01": [1, 2, 2, None],
            "2025-04-01": [2, 3],
            "2025-07-01": [1, 3],
        }
        members_df = people(
            *[
                member(member_id, day)
                for day, ids in extracts.items()
                for member_id in ids
            ]
        )
        assert_report_rows(
            members.enrolment_movements(members_df),
            (at("2025-01-01"), 2, 2, 0, 0, 0, None),
            (at("2025-04-01"), 2, 1, 1, 0, 1, 0.5),
            (at("2025-07-01"), 2, 0, 1, 1, 1, 0.5),
        )


class TestProviders:
    def test_equally_paid_providers_share_a_rank(self, claims, practices):
        unpaid_claims = [
            make_claim(status=status, paid_amt=0.0) for status in ("DENIED", "PENDING")
        ]
        providers_df = practices(provider(10), provider(11), provider(12))
        assert_report_rows(
            providers.scorecard(
                claims(make_claim(), *unpaid_claims, make_claim(provider_id=11)),
                providers_df,
            ),
            (10, "Imaging", 3, 1, 80.0, 0.5, 1 / 3, 4.0, 1),
            (11, "Imaging", 1, 1, 80.0, 0.0, 1 / 3, 4.0, 1),
            (12, "Imaging", 0, 0, 0.0, None, 1 / 3, None, 3),
        )

    def test_risk_is_high_when_three_month_average_turnaround_exceeds_15_days(
        self, claims
    ):
        turnaround_by_day = {"2025-01-01": 15, "2025-03-01": 16, "2025-04-01": 14}
        assert_report_rows(
            providers.risk_trend(
                claims(*[decided_after(n, day) for day, n in turnaround_by_day.items()])
            ),
            (10, JAN, 1, 15.0, "LOW_RISK", False),
            (10, MAR, 2, 15.5, "HIGH_RISK", True),
            (10, APR, 2, 15.0, "LOW_RISK", True),
        )

    def test_spike_requires_four_deviations_and_three_months_of_history(self, claims):
        monthly_counts = {10: (1, 1, 1, 9), 11: (1, 1, 1, 8), 12: (0, 1, 1, 30)}
        rows = [
            make_claim(f"2025-0{month}-01", provider_id=provider_id)
            for provider_id, counts in monthly_counts.items()
            for month, claim_count in enumerate(counts, start=1)
            for _ in range(claim_count)
        ]
        assert_report_rows(
            providers.billing_spikes(claims(*rows)), (10, APR, 9, 900.0, 1.0, 4.0)
        )

    def test_case_mix_baseline_excludes_providers_own_claims(self, claims):
        peer_claims = [
            make_claim(provider_id=11, amount=amount) for amount in (40.0, 60.0, 0.0)
        ]
        claims_df = claims(make_claim(), make_claim(diagnosis="ONLY"), *peer_claims)
        assert_report_rows(
            providers.case_mix_index(claims_df),
            (10, 1, 100.0, 50.0, 2.0),
            (11, 2, 100.0, 200.0, 0.5),
        )

    def test_percentiles_are_observed_values(self, claims, practices):
        claims_df = claims(*[decided_after(days) for days in (-1, 0, 3, 15, 16)])
        report = providers.turnaround_percentiles(claims_df, practices(provider(10)))
        assert_report_rows(report, ("Imaging", JAN, 4, 3, 16, 16, 16, 0.25))


class TestLifecycle:
    @pytest.fixture
    def history(self, claims):
        statuses = {
            2: "PENDING",
            3: "PENDING",
            5: "DENIED",
            6: None,
            7: "PENDING",
            9: "PAID",
        }
        loads = [
            claim("a", f"2025-03-0{day}", status=status)
            for day, status in statuses.items()
        ]
        return claims(*loads, loads[0])

    def test_status_duration_starts_at_first_load_with_that_status(self, history):
        assert_report_rows(
            lifecycle.status_transitions(history),
            ("PENDING", "DENIED", 1, 1, 3.0, 3),
            ("DENIED", "PENDING", 1, 1, 2.0, 2),
            ("PENDING", "PAID", 1, 1, 2.0, 2),
        )

    def test_claim_can_be_reopened_and_overturned(self, history):
        status_path = "PENDING>DENIED>PENDING>PAID"
        expected = (
            "a",
            6,
            at("2025-03-02"),
            1,
            status_path,
            at("2025-03-05"),
            True,
            True,
        )
        assert_report_rows(lifecycle.claim_lifecycles(history), expected)

    def test_inventory_rolls_forward(self, history):
        assert_report_rows(
            lifecycle.inventory_roll_forward(history).where(
                "day(ingestion_ts) IN (2, 3, 5, 7)"
            ),
            (at("2025-03-02"), 0, 1, 0, 0, 1, 100.0),
            (at("2025-03-03"), 1, 0, 0, 0, 1, 100.0),
            (at("2025-03-05"), 1, 0, 0, 1, 0, 0.0),
            (at("2025-03-07"), 0, 0, 1, 0, 1, 100.0),
        )

    def test_backlog_is_bucketed_by_age_in_calendar_days(self, claims):
        claim_dates = [
            at("2025-04-01") - timedelta(days=age) for age in (-1, 0, 15, 16, 90, 91)
        ]
        assert_report_rows(
            lifecycle.pending_backlog(
                claims(
                    make_claim(),
                    *[make_claim(day, status="PENDING") for day in claim_dates],
                ),
                APR,
            ),
            (10, "UNKNOWN", 1, 20.0, None),
            (10, "0-15", 2, 40.0, 15),
            (10, "16-30", 1, 20.0, 16),
            (10, "31-90", 1, 20.0, 90),
            (10, "91+", 1, 20.0, 91),
        )

    def test_survival_treats_pending_claims_as_right_censored(self, claims, practices):
        claims_df = claims(
            *map(decided_after, (1, 3, 5)), make_claim("2025-03-30", status="PENDING")
        )
        assert_report_rows(
            lifecycle.decision_survival(claims_df, practices(provider(10)), APR),
            ("Imaging", 1, 1, 0, 4, 0.75),
            ("Imaging", 2, 0, 1, 3, 0.75),
            ("Imaging", 3, 1, 0, 2, 0.375),
            ("Imaging", 5, 1, 0, 1, 0.0),
        )

    def test_provider_change_posts_reversal_and_new_payment(self, claims):
        claims_df = claims(
            claim("a", "2025-03-02", paid_amt=0.3),
            claim("a", "2025-03-03", paid_amt=0.1),
            claim("a", "2025-03-04", paid_amt=0.1, provider_id=11),
        )
        assert_report_rows(
            reserving.payment_postings(claims_df).drop("claim_id"),
            (at("2025-03-02"), 10, "PAYMENT", 0.3, 0.3),
            (at("2025-03-03"), 10, "ADJUSTMENT", -0.2, 0.1),
            (at("2025-03-04"), 10, "REVERSAL", -0.1, 0.0),
            (at("2025-03-04"), 11, "PAYMENT", 0.1, 0.1),
        )


class TestIntegrity:
    def test_detects_duplicate_payment_despite_intervening_unpaid_duplicate(
        self, claims
    ):
        claims_df = claims(
            claim("first", claim_ts="2025-03-01"),
            claim("denied", claim_ts="2025-03-02", status="DENIED", paid_amt=0.0),
            claim("again", claim_ts="2025-03-04"),
            claim("four days on", claim_ts="2025-03-08"),
            claim("above", diagnosis="B", paid_amt=100.01),
            claim("refused", diagnosis="C", status="REJECTED"),
        )
        assert_report_rows(
            integrity.overpayments(claims_df).drop("provider_id", "amount", "paid_amt"),
            ("again", "PAID_TWICE", "first", 80.0),
            ("above", "PAID_ABOVE_BILL", None, 0.01),
            ("refused", "PAID_THOUGH_REFUSED", None, 80.0),
        )

    def findings(self, spark, days, member_loads, member_terminations=()):
        def build_coverage_periods(entity, loads=(), terminations=()):
            loads_df = input_frame(spark, f"{entity}_loads", *loads)
            terminations_df = input_frame(
                spark, f"{entity}_terminations", *terminations
            )
            return integrity.coverage_periods(loads_df, terminations_df, f"{entity}_id")

        claims_df = input_frame(
            spark, "claim_loads", *[claim(day, claim_ts=day) for day in days]
        )
        coverage_dfs = build_coverage_periods(
            "member", member_loads, member_terminations
        ), build_coverage_periods("provider")
        uncovered_df = integrity.uncovered_claims(claims_df, *coverage_dfs)
        return uncovered_df.select(
            "claim_id", "problem", "covered_from", "covered_until"
        )

    def test_member_is_not_covered_during_enrolment_gap(self, spark):
        join_ts = datetime(2024, 6, 1)
        member_loads = [
            member(1, day, join_ts=join_ts) for day in ("2025-01-01", "2025-07-01")
        ]
        member_loads += [member(2, "2025-04-01"), member(2, "2025-10-01")]
        days = ["2024-05-31", "2024-06-01", "2025-03-31", "2025-04-01", "2025-05-15"]
        days += ["2025-07-01", "2025-10-01"]
        assert_report_rows(
            self.findings(spark, days, member_loads),
            ("2024-05-31", "NOT_YET_COVERED", join_ts, at("2025-04-01")),
            ("2025-04-01", "NO_LONGER_COVERED", join_ts, at("2025-04-01")),
            ("2025-05-15", "NO_LONGER_COVERED", join_ts, at("2025-04-01")),
            ("2025-10-01", "NO_LONGER_COVERED", at("2025-07-01"), at("2025-10-01")),
        )

    def test_latest_termination_notice_ends_coverage_or_cancels_earlier_notices(
        self, spark
    ):
        end_ts_by_load = {
            "2025-01-05": "2025-01-10",
            "2025-01-06": "2025-02-01",
            "2025-01-07": None,
        }
        terminations = [
            {"member_id": 1, "ingestion_ts": day, "end_ts": end_ts}
            for day, end_ts in end_ts_by_load.items()
        ]
        days = ["2025-01-31", "2025-02-01"]
        expected = ("2025-02-01", "NO_LONGER_COVERED", None, at("2025-02-01"))
        assert_report_rows(
            self.findings(spark, days, [member(1)], terminations[:2]), expected
        )
        assert_report_rows(self.findings(spark, days, [member(1)], terminations))


class TestDeliveries:
    @pytest.mark.parametrize(
        ("distinct", "times_sent", "status"),
        [
            (10, 2, "DOUBLED"),
            (5, 2, "DOUBLED"),
            (20, 1, "HIGH"),
            (15, 1, "NORMAL"),
            (5, 1, "NORMAL"),
            (4, 1, "LOW"),
        ],
    )
    def test_load_volume_is_classified_against_ten_row_baseline(
        self, claims, distinct, times_sent, status
    ):
        baseline_claims = [claim(f"old {n}", "2025-03-03") for n in range(10)]
        load_times = [f"2025-03-10 0{hour}:00" for hour in range(times_sent)]
        claims_df = claims(
            *baseline_claims,
            *[
                claim(str(n), load_time)
                for n in range(distinct)
                for load_time in load_times
            ],
        )
        assert_report_rows(
            load_checks.detect_volume_anomalies(claims_df).where("day(load_date) > 8"),
            (date(2025, 3, 9), 0, 0, None, "MISSING"),
            (date(2025, 3, 10), distinct * times_sent, distinct, 10.0, status),
        )

    def test_merge_preview_lists_changed_columns(self, claims):
        incoming_df = claims(
            claim("new"), claim("same"), claim("changed", paid_amt=None, status="X")
        )
        assert_report_rows(
            preview.preview_merge(
                incoming_df, claims(*map(claim, ["same", "changed", "absent"]))
            ),
            ("INSERT", None, 1, 100.0, 80.0),
            ("UNCHANGED", "", 1, 0.0, 0.0),
            ("UPDATE", "paid_amt,status", 1, 0.0, -80.0),
        )

    def test_amounts_sent_in_cents_are_flagged_as_drift(self, claims):
        report = preview.measure_drift(
            claims(claim("a", amount=10_000.0)), claims(claim("a"))
        )
        assert_report_rows(
            report.where("attribute IN ('amount', 'status')"),
            ("amount", 1, 1, math.log(3), "DRIFTED"),
            ("status", 0, 0, 0.0, "STABLE"),
        )
