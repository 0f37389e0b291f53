"""Random edge-case tables that are unlike typical data but still satisfy the input contracts.

Values are sampled from small pools so that ties, duplicates and boundary cases are common. The
first value of each ID pool is a hot key covering a third of the rows. All names, IDs and malformed
text are synthetic.
"""

from datetime import datetime, timedelta
from random import Random

from claimflow.schemas import DATASET_FIELDS

LOAD_TIMES = (
    "2024-12-31 23:59:59",
    "2025-01-01",
    "2025-03-09 02:30",
    "2025-06-01",
    "2025-06-30 06:00",
    "2025-07-01",
    "2025-10-01",
    "2025-10-16 23:00",
    "2025-10-25",
    "2025-11-01 12:00",
)
CLAIM_DAYS = ("2024-01-31", "2024-11-01", "2024-12-31", "2025-06-30", "2025-08-31")
AMOUNTS = (100.0,) * 8 + (
    200.0,
    0.1,
    0.2,
    1.0,
    0.0,
    -8.0,
    49_999.99,
    50_000.0,
    133.33,
    None,
)
PAYMENTS = (
    0.0,
    0.1,
    0.2,
    1.0,
    14.5,
    28.5,
    100.0,
    201.0,
    -1.0,
    25_000.0,
    -25_000.0,
    None,
)
STATUSES = (
    "PAID",
    "PAID",
    "DENIED",
    "REJECTED",
    "PENDING",
    "PENDING",
    "paid",
    "",
    None,
)
DIAGNOSES = ("A1", "A1.2", "B2", "b2", "C3", "É4", "😀", "", None)
NAMES = (
    "Ana Lo",
    "ana lo",
    " Ana Lo ",
    "Ana Loo",
    "Aña Lo",
    "Жан Lo",
    "na Lo",
    "A😀a Lo",
    "",
    None,
)

RAW_IDS = (
    "1",
    " 2 ",
    "+3",
    "-4",
    "005",
    "\t6",
    "4000000000",
    "9" * 19,
    "7.0",
    "x",
    " ",
    "",
    None,
)
RAW_TEXTS = (" paid ", "Ob-GYN  md", "éa\tçb", "жу\xa0", "ely, nv", "  ", "", None)
RAW_AMOUNTS = (
    1.005,
    2.675,
    0.004,
    -0.005,
    49_999.995,
    49_999.994,
    0.0,
    -5.0,
    100.0,
    None,
)
RAW_DATES = (
    "2025-03-09 02:30:00",
    "2024-02-29",
    "2025-01-01 23:59:59",
    "2025-02-29",
    "2025-01-01 24:00:00",
    "2025-1-1",
    "2025-01-01T09:00:00",
    "2025-01-01 09:00",
    " 2025-01-01",
    "2025",
    "",
    None,
)
QUOTED_FIELDS = ('"7"', '"a, b"', '" "', '""')
CSV_FIELDS = (
    "1",
    "2",
    " 3 ",
    "+4",
    "1e2",
    "1d",
    ".5",
    "3000000000",
    *QUOTED_FIELDS,
    "",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    join_dates = ("2023-12-31", "2024-11-15", "2025-07-01", None)
    locations = ("AV", "AV", "BQ", "", None)
    extract_times = (
        LOAD_TIMES[0],
        LOAD_TIMES[1],
        LOAD_TIMES[3],
        LOAD_TIMES[4],
        LOAD_TIMES[8],
    )
    termination_pools = {"end_ts": (*CLAIM_DAYS, None), "ingestion_ts": LOAD_TIMES[:3]}

    def generate_rows(count: int, **pools) -> list[dict]:
        rows = [
            {name: choice(pool) for name, pool in pools.items()} for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    return {
        "claim_loads": _generate_claim_loads(rng),
        "member_loads": generate_rows(
            200,
            member_id=_skewed_ids(40) + [None],
            member_name=NAMES,
            age=(17, 17, 17, 17, 18, 65, -1, None),
            gender=("F", "F", "F", "F", "f", None),
            state=locations,
            join_ts=join_dates,
            ingestion_ts=extract_times,
        ),
        "provider_loads": generate_rows(
            60,
            provider_id=_skewed_ids(12) + [None],
            provider_name=NAMES,
            speciality=("Imaging", "Imaging", "Eye Care", "", None),
            city=locations,
            state=locations,
            join_ts=join_dates,
            ingestion_ts=extract_times,
        ),
        "raw_claims": generate_rows(
            200,
            claim_id=[
                *map(str, _skewed_ids(60)),
                " 1",
                "01",
                "r1",
                "R1",
                " ",
                "",
                None,
            ],
            member_id=RAW_IDS,
            provider_id=RAW_IDS,
            diagnosis=RAW_TEXTS,
            claim_date=RAW_DATES,
            amount=RAW_AMOUNTS,
            paid_amt=RAW_AMOUNTS,
            status=RAW_TEXTS,
            adjudicated_date=RAW_DATES,
            landed_ts=("2025-11-01", "2025-11-02 12:00"),
        ),
        "raw_members": generate_rows(
            40,
            member_id=RAW_IDS,
            member_name=RAW_TEXTS,
            age=(17, 999, None),
            gender=RAW_TEXTS,
            state=(" av", "BQ", "", None),
            join_date=RAW_DATES,
        ),
        "raw_providers": generate_rows(
            30,
            provider_id=RAW_IDS,
            **dict.fromkeys(
                ("provider_name", "speciality", "city", "state"), RAW_TEXTS
            ),
            join_date=RAW_DATES,
        ),
        "landing_lines": _generate_landing_lines(rng),
        "member_terminations": generate_rows(
            20, member_id=_skewed_ids(40) + [None], **termination_pools
        ),
        "provider_terminations": generate_rows(
            8, provider_id=_skewed_ids(12) + [None], **termination_pools
        ),
    }


def _skewed_ids(count: int) -> list[int]:
    return [1] * (count // 2) + list(range(2, count + 1))


def _generate_claim_loads(rng: Random) -> list[dict]:
    choice = rng.choice

    def generate_claim_fields() -> dict:
        offset = timedelta(
            days=choice((0, 0, 1, 3, 4, 30, 31)), hours=choice((0, 0, 23))
        )
        claim_ts = datetime.fromisoformat(choice(CLAIM_DAYS)) + offset
        adjudicated_ts = claim_ts + timedelta(
            days=choice((-1, 0, 15, 16, 40, 420)), hours=choice((0, 2))
        )
        return {
            "member_id": choice(_skewed_ids(24) + [99]),
            "provider_id": choice(_skewed_ids(14) + [None]),
            "diagnosis": choice(DIAGNOSES + ("A1",) * 4),
            "claim_ts": choice([claim_ts] * 12 + [None]),
            "amount": choice(AMOUNTS),
            "paid_amt": choice(PAYMENTS),
            "status": choice(STATUSES),
            "adjudicated_ts": choice([adjudicated_ts] * 5 + [None]),
        }

    loads = []
    for claim_id in [*map(str, range(350)), "", "007", "r7", "R7", "é", "😀"]:
        row = generate_claim_fields()
        for ingestion_ts in rng.sample(LOAD_TIMES, choice((1, 1, 2, 3, 6))):
            row = row | dict(
                rng.sample(list(generate_claim_fields().items()), choice((0, 1, 4)))
            )
            loads += [
                row | {"claim_id": claim_id, "ingestion_ts": ingestion_ts}
            ] * choice((1, 1, 1, 2))
    return loads + [loads[0]] * (len(loads) // 2)


def _generate_landing_lines(rng: Random) -> list[dict]:
    choice = rng.choice
    rows = []
    for dataset, schema in [*DATASET_FIELDS.items(), ("notes", {"text": "string"})]:
        columns = list(schema)
        headers = {
            "plain.csv": ",".join(columns),
            "_odd [1]: 50%.csv": ", ".join(
                name.upper() for name in [*columns, "channel", columns[0]]
            ),
            "reversed.csv": ",".join(["extra", *reversed(columns[1:]), '"year"']),
            "upload.csv.tmp": ",".join(columns),
            "header_only.csv": ",".join(columns),
            "blank.csv": "  ",
        }
        for file_name, header in headers.items():
            lines = [""] * choice((0, 2)) + [header]
            for _ in range(0 if file_name in ("header_only.csv", "blank.csv") else 30):
                n_fields = len(columns) + choice((-3, 0, 0, 0, 3))
                record = ",".join(
                    choice(CSV_FIELDS + RAW_DATES[:2]) for _ in range(n_fields)
                )
                lines.append(choice([record] * 12 + ["", "  ", "\t", "#a\\,b", header]))
            for line_no, line in enumerate(lines, start=1):
                landed_ts = choice(
                    ("2025-11-01", "2025-11-01", "2025-11-02 01:30:00.5")
                )
                metadata = {
                    "dataset": dataset,
                    "file_name": file_name,
                    "line_no": line_no,
                }
                rows.append({**metadata, "landed_ts": landed_ts, "line": line})
    rng.shuffle(rows)
    return rows
