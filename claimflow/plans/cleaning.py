"""The cleaning job: clean raw records and write them to the partitioned clean zone."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS, JOIN_MONTH
from claimflow.functions.money import total
from claimflow.models import clean
from claimflow.operators.frames import (
    move_columns_to_front,
    create_literal_df,
    union_all,
)
from claimflow.plans.journal import BUILT, NOT_DELIVERED, Outcome, run_independent_steps
from claimflow.quality.deliveries import sample_nonpositive_amounts
from claimflow.schemas import DATASET_FIELDS
from claimflow.sources import clean_zone, raw_zone
from claimflow.sources.parquet import read_back

log = logging.getLogger(__name__)

# Returns the raw records of the named dataset, or None if no files were delivered for it.
Delivery = Callable[[str], DataFrame | None]


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's ID column, cleaning function and partition columns."""

    id_column: str
    clean: Callable[[DataFrame, datetime], DataFrame]
    partition_by: Sequence[str]


DATASETS = {
    "claims": DatasetSpec(
        "claim_id", clean.clean_claims, CLAIM_MONTH_PARTITION_COLUMNS
    ),
    "members": DatasetSpec("member_id", clean.clean_members, JOIN_MONTH),
    "providers": DatasetSpec("provider_id", clean.clean_providers, JOIN_MONTH),
}


def csv_delivery(spark: SparkSession, raw_dir: str) -> Delivery:
    """Return a reader for the raw zone's CSV folders. A header-only file counts as delivered."""

    def read_if_delivered(dataset: str) -> DataFrame | None:
        if raw_zone.has_completed_uploads(spark, raw_dir, dataset):
            return raw_zone.read_dataset(spark, raw_dir, dataset)
        return None

    return read_if_delivered


def empty_clean_dataset(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the dataset's clean zone schema."""
    spec = DATASETS[name]
    df = spec.clean(create_literal_df(spark, [], DATASET_FIELDS[name]), datetime.min)
    return move_columns_to_front(df, df.drop(*spec.partition_by).columns)


def clean_dataset(
    name: str, raw_df: DataFrame, clean_dir: str, run_time: datetime
) -> tuple[DataFrame, int]:
    """Clean a dataset, overwrite its clean folder, and return the stored data and row count."""
    spec = DATASETS[name]
    output_dir = f"{clean_dir}/{name}"
    cleaned_df = spec.clean(raw_df, run_time)
    row_count = clean_zone.write_dataset(cleaned_df, output_dir, spec.partition_by)
    log.info("wrote %d clean %s to %s", row_count, name, output_dir)
    stored_df = read_back(cleaned_df, output_dir)
    if name == "claims":
        _warn_of_nonpositive_amounts(stored_df)
    return stored_df, row_count


def clean_delivery(
    spark: SparkSession, delivery: Delivery, clean_dir: str, run_time: datetime
) -> dict[str, Outcome]:
    """Clean all three datasets and return the outcome and row count of each.

    Everything downstream depends on claims, so a claims failure is raised immediately. A members or
    providers failure is reported without affecting the other datasets. If a dataset was not
    delivered, its clean folder is left unchanged.
    """

    def run_step(name: str) -> Outcome:
        if (raw_df := delivery(name)) is None:
            return Outcome(NOT_DELIVERED)
        _, row_count = clean_dataset(name, raw_df, clean_dir, run_time)
        return Outcome(BUILT, row_count)

    claims_outcome = run_step("claims")
    other_outcomes = run_independent_steps(
        spark, {name: partial(run_step, name) for name in ("members", "providers")}
    )
    return {"claims": claims_outcome, **other_outcomes}


def clean_raw_zone(
    spark: SparkSession, raw_dir: str, clean_dir: str, run_time: datetime
) -> dict[str, Outcome]:
    """Run the cleaning job on the CSV folders in ``raw_dir`` and write the clean zone.

    The clean zone mirrors the raw zone, so a folder with no files is treated as an empty dataset.
    """
    delivery = partial(raw_zone.read_dataset, spark, raw_dir)
    return clean_delivery(spark, delivery, clean_dir, run_time)


def partition_summary(
    spark: SparkSession, clean_dir: str, names: Sequence[str]
) -> DataFrame:
    """Return each partition's row count, distinct ID count and, for claims, total billed amount."""

    def summarize_dataset(name: str) -> DataFrame:
        spec = DATASETS[name]
        year, month = (F.col(column).cast("int") for column in spec.partition_by)
        return (
            clean_zone.read_folder(spark, f"{clean_dir}/{name}")
            .groupBy(
                F.lit(name).alias("dataset"), year.alias("year"), month.alias("month")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(spec.id_column).alias("distinct_ids"),
                (total("amount") if name == "claims" else F.lit(None)).alias(
                    "total_amount"
                ),
            )
        )

    return union_all(summarize_dataset(name) for name in names)


def _warn_of_nonpositive_amounts(claims: DataFrame) -> None:
    examples = sample_nonpositive_amounts(claims).collect()
    if examples:
        ids = [example.claim_id for example in examples]
        log.warning(
            "%d claims bill nothing or less, such as %s",
            examples[0].suspect_claims,
            ids,
        )
