"""Declarative data quality checks that run together and report failures instead of raising."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null
from claimflow.operators.frames import union_all
from claimflow.operators.joins import lookup_join

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Status of a failing test at each severity. Only FAIL blocks downstream models.
SEVERITY_TO_STATUS = {"error": FAIL, "warn": WARN}


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that fails when the SQL ``condition`` is false; a null result passes."""

    name: str
    condition: str

    def fails(self) -> Column:
        """Return a boolean column that is true for failing rows."""
        return F.expr(f"({self.condition}) IS FALSE")


def not_null(column: str) -> RowCheck:
    """Build a check that a column contains no nulls."""
    return RowCheck(f"not_null_{column}", f"{column} IS NOT NULL")


def accepted_values(column: str, values: Sequence[str]) -> RowCheck:
    """Build a check that a column is null or in ``values``, which must be plain strings."""
    return RowCheck(
        f"accepted_{column}", f"{column} IN ({', '.join(map(repr, values))})"
    )


def pass_or_fail(failures: Column) -> Column:
    """Return FAIL if the failure count is positive, otherwise PASS."""
    return F.when(failures > 0, FAIL).otherwise(PASS)


@dataclass(frozen=True)
class CheckSuite:
    """Tests for one table: uniqueness of non-null ``key`` values, plus row-level ``checks``."""

    key: str
    checks: Sequence[RowCheck]

    @property
    def unique_test(self) -> str:
        """Name of the key uniqueness test."""
        return f"unique_{self.key}"

    def run(self, df: DataFrame) -> DataFrame:
        """Return one row per test with its ``failures`` and ``status``, using a single scan.

        Row checks count failing rows; the uniqueness test counts keys that occur more than once.
        """
        counts_by_key = df.groupBy(self.key).agg(
            F.count(self.key).alias("_copies"),
            *[F.count_if(check.fails()).alias(check.name) for check in self.checks],
        )
        totals = counts_by_key.agg(
            F.count_if(F.col("_copies") > 1).alias(self.unique_test),
            *[
                zero_if_null(F.sum(check.name)).alias(check.name)
                for check in self.checks
            ],
        )
        results = totals.unpivot([], None, "test_name", "failures")
        return results.withColumn("status", pass_or_fail(F.col("failures")))

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return each row once per test it fails, with ``test_name`` as the first column."""
        failed_tests = F.array(
            *[F.when(check.fails(), check.name) for check in self.checks]
        )
        key_counts = df.groupBy(self.key).agg(F.count(self.key).alias("_copies"))
        duplicates_df = lookup_join(
            df, key_counts.where("_copies > 1"), [self.key], "semi"
        )
        return union_all(
            [
                df.select(F.explode(failed_tests).alias("test_name"), "*").dropna(
                    subset="test_name"
                ),
                duplicates_df.withColumn("test_name", F.lit(self.unique_test)),
            ]
        )


def verdict(results: DataFrame, severity: str = "error") -> tuple[str, int]:
    """Return a suite's overall status at the given severity and its total failure count."""
    (failures,) = results.agg(zero_if_null(F.sum("failures"))).first()
    failure_status = SEVERITY_TO_STATUS[severity]
    return failure_status if failures else PASS, failures
