"""Generate a small edge-case dataset: nulls, duplicates, ties, hot keys and unparseable values.

All data is synthetic, and the malformed values are intentional.
"""

import csv
import hashlib
import io
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from claimloom import schema
from claimloom.features import catalog
from tests.builders import (
    FEATURES_SCHEMA,
    LINEAGE_SCHEMA,
    make_arrow_table,
    stringify_claim,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
MEMBERS = ["hot", "m1", "M1", "m1 ", "", "é", "a|b", "NA"]
MEMBERS += [*(f"m{n}" for n in range(2, 25)), "～", "😀"]
PROVIDERS = ["hub", "p1", "P1", "", *(f"p{n}" for n in range(2, 20)), "～", "😀"]
CODES = [
    "99213",
    "00100",
    "100",
    "9",
    "99",
    "8",
    "70001",
    "J1",
    "j1",
    " 99",
    "",
    "97110",
]
ENTITY_IDS = {"member": MEMBERS, "provider": PROVIDERS, "service_line": CODES}
BOUNDARY_DATES = [
    date(2025, 2, 28),
    date(2025, 6, 9),
    date(2025, 8, 31),
    date(2025, 12, 9),
    date(2026, 6, 9),
]
EDGE_CASE_NUMBERS = [
    *("30.0", "+8.50", ".75", "5.", "1.2e+02", " 7 ", "-0", "-1", "1E1", "2147483647"),
    *(
        "2147483648",
        "0.5",
        "1e999",
        "NaN",
        "nan",
        "inf",
        "Infinity",
        "30d",
        "1f",
        "0x10",
        "1,250",
    ),
    *("1_0", "", " ", ".", "e5", "1e", "--1", "1 2", "\t1", "٣", "<NA>", None),
]
EDGE_CASE_DATES = [
    *("2024-02-29", "2025-02-29", "2026-13-01", "2026-1-5", "20260105", "03/14/2026"),
    *("2026-01-05 ", "2026-01-05T00:00", "1500-03-01", "", None),
]
RUN_DATES = ["2025-06-09", "2025-09-09", "2025-12-09"]


def write_edge_case_tables(data_dir: Path, size: int = 400, seed: int = 7) -> str:
    """Write each input table as three Parquet part files and return the data directory."""
    rng = Random(seed)
    files, lines = _generate_deliveries(rng, size // 8)
    features = _generate_features(rng) if size else []
    tables = {
        "claims": (
            _add_duplicates(rng, [_generate_claim(rng) for _ in range(size)]),
            schema.CLAIMS_SCHEMA,
        ),
        "claim_adjustments": (
            _generate_adjustments(rng, size // 4),
            schema.ADJUSTMENTS_SCHEMA,
        ),
        "submitted_claims": (
            _generate_submissions(rng, size),
            schema.SUBMISSIONS_SCHEMA,
        ),
        "claim_files": (files, "file_id bigint, file_name string, header_line string"),
        "claim_file_lines": (lines, "line_id bigint, file_id bigint, line_text string"),
        "stored_features": (features, FEATURES_SCHEMA),
        "stored_lineage": (_generate_lineage(rng, features), LINEAGE_SCHEMA),
        "feature_requests": (_generate_requests(rng, size), schema.REQUESTS_SCHEMA),
    }
    for name, (rows, table_schema) in tables.items():
        rng.shuffle(rows)
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(rows[part::3], table_schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _add_duplicates(rng: Random, rows: list) -> list:
    return rows + [row for row in rows if rng.random() < 0.1] + rows[:1] * 20


def _generate_timestamp(rng: Random, base_date: date) -> datetime:
    shifted_date = base_date + timedelta(rng.choice([-40, 0, 0, 1, 5, 90]))
    return datetime.combine(shifted_date, rng.choice([time.min, time(2, 30), time.max]))


def _generate_claim(rng: Random) -> dict:
    choice = rng.choice
    service_date = choice(BOUNDARY_DATES) + timedelta(
        choice([-400, -30, -29, -1, 0, 0, 1, 15])
    )
    provider_id = _skewed_choice(rng, PROVIDERS)
    specialties = ["Cardiology", "cardiology", "Lab", "", None]
    return {
        "claim_id": _skewed_choice(rng, [f"c{n}" for n in range(300)] + ["C1", ""]),
        "member_id": _skewed_choice(rng, MEMBERS),
        "provider_id": provider_id,
        "service_code": _skewed_choice(rng, CODES),
        "service_date": service_date,
        "member_birth_date": choice(
            [date(1970, 6, 9)] * 20 + [date(1900, 1, 1), date(2030, 1, 1)]
        ),
        "provider_specialty": choice(
            [None] if provider_id in ("p2", "p3") else specialties
        ),
        "allowed_amount": (
            0.1 if provider_id < "p14" else choice([0.0, 0.1, 0.2, 99.99, 12500000.37])
        ),
        "paid_amount": choice([0.0, -5.25, 0.1, 80.0]),
        "days_supply": choice([0, 0, 0, 0, 1, 30, 62, -10] * 5 + [2**31 - 1, -(2**31)]),
        "place_of_service": choice(
            ["ER", "ER", "er", " ER", "INPATIENT", "INPATIENT", "", None]
        ),
        "diagnosis_code": choice(
            ["E11.9", "e11.9", "I10", " I10", "I1", "Z00", "", None]
        ),
        "procedure_code": choice(["X", 'say "a, b" \\', '"', "😀", None]),
        "claim_status": choice(["PAID", "DENIED", "paid", None]),
        "denial_flag": choice([0, 0, 1, -1, 9]),
        "readmission_30d": choice([0, 0, 0, 1, -1, 2]),
        "adverse_event_flag": choice([0, 0, 0, 1]),
        "referring_provider_id": choice(
            [None] * 6 + [provider_id, "never bills", choice(PROVIDERS)]
        ),
        "quality_score_cms": choice([1.0, 3.3, 4.9]),
        "risk_score": choice([0.03125, 0.0001, 1.1, 2.2, -0.00001]),
        "clinical_appropriateness": choice(
            ["appropriate", "review", "Review", "", None]
        ),
        "received_at": _generate_timestamp(rng, service_date),
    }


def _generate_adjustments(rng: Random, count: int) -> list[dict]:
    rows = [
        {**_generate_claim(rng), "adjustment_id": n, "is_void": rng.random() < 0.3}
        for n in range(count)
    ]
    return _add_duplicates(rng, rows)


def _generate_raw_claim(rng: Random, corruption_rate: float) -> dict:
    row = stringify_claim(_generate_claim(rng))
    for columns, edge_cases in (
        (schema.ID_COLUMNS, [None, "", "NA"]),
        (schema.DATE_COLUMNS, EDGE_CASE_DATES),
        (schema.NUMERIC_COLUMNS, EDGE_CASE_NUMBERS),
    ):
        row.update(
            {
                name: rng.choice(edge_cases)
                for name in columns
                if rng.random() < corruption_rate
            }
        )
    return row


def _generate_submissions(rng: Random, count: int) -> list[dict]:
    return [
        {
            **_generate_raw_claim(rng, 0.05),
            "submission_id": n,
            "batch_id": _skewed_choice(rng, list(range(150))),
            "remark": rng.choice([None, "", "NA"]),
        }
        for n in range(count)
    ]


def _generate_deliveries(rng: Random, count: int) -> tuple[list[tuple], list[tuple]]:
    def to_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    files, lines = [], []
    for file_id in range(-1, count - 1):
        columns = rng.sample(schema.CLAIM_COLUMNS, rng.choice([21] * 9 + [19]))
        columns += rng.choice([[], [], ["a, b"], ["claim_id"], ["RISK_SCORE"]])
        file_name = rng.choice(
            ["a.csv"] * 6 + ["é +%.CSV", "_a.csv", "a.csv.bak", "a.gz", "csv", ""]
        )
        header = rng.choice(
            [to_csv_line(columns)] * 12 + [None, "", "\ufeff" + ",".join(columns)]
        )
        if file_id != 3:
            files.append((file_id, file_name, header))
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            row = _generate_raw_claim(rng, 0.01)
            fields = [row.get(name) for name in columns]
            malformed_lines = [
                to_csv_line([*fields, ""]),
                to_csv_line(fields[:-2]),
                header,
                "",
                " ",
                None,
            ]
            lines.append(
                (
                    len(lines),
                    file_id,
                    rng.choice([to_csv_line(fields)] * 20 + malformed_lines),
                )
            )
    return files, lines


def _generate_features(rng: Random) -> list[tuple]:
    categorical_values = {
        "utilization_tier": ["low", "medium", "high", "high", "High", None],
        "specialty": ["Cardiology", "Lab", "", None],
        "outlier_flag": ["1", "1", "0", "1.0", " 1", None],
    }
    numeric_values = ["1", "1.0", "0.25", "3"] * 15 + EDGE_CASE_NUMBERS
    rows = []
    for run_date in RUN_DATES:
        for entity_type, entity in catalog.build_entities().items():
            for entity_id in rng.sample(
                ENTITY_IDS[entity_type], len(ENTITY_IDS[entity_type]) - 2
            ):
                for name in (
                    feature.name for feature in entity.features if rng.random() < 0.95
                ):
                    value = rng.choice(categorical_values.get(name, numeric_values))
                    key = f"{entity_id}|{entity_type}|{name}|{run_date}" + rng.choice(
                        [""] * 30 + ["?"]
                    )
                    row_id = hashlib.sha256(key.encode()).hexdigest()[:32]
                    rows.append((row_id, entity_id, entity_type, name, value, run_date))
    rows.append(("other type", "hot", "Member", "cost_trend_12m", "99", RUN_DATES[-1]))
    rows.append(("other name", "lonely", "member", "shoe_size", "42", RUN_DATES[0]))
    return rows


def _generate_lineage(rng: Random, features: list[tuple]) -> list[tuple]:
    row_ids = [rng.choice([row[0]] * 20 + ["orphan"]) for row in features]
    timestamps = [f"2026-01-0{day}T00:00+00:00" for day in (1, 2, 3)]
    rows = [
        (row_id, "raw_claims", rng.choice(["select\n1", None]), rng.choice(timestamps))
        for row_id in row_ids
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return _add_duplicates(rng, rows)


def _generate_requests(rng: Random, count: int) -> list[tuple]:
    rows = []
    for request_id in range(count):
        entity = _skewed_choice(rng, list(catalog.build_entities().values()))
        rows.append(
            (
                request_id,
                rng.choice([entity.entity_type] * 10 + ["Member", None]),
                _skewed_choice(rng, [*ENTITY_IDS[entity.entity_type], "unknown", None]),
                _skewed_choice(
                    rng, [*(feature.name for feature in entity.features), None]
                ),
                _generate_timestamp(rng, rng.choice(BOUNDARY_DATES)),
            )
        )
    return _add_duplicates(rng, rows)
