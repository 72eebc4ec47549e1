"""Small synthetic input tables covering the edge cases that the schemas allow.

They contain many nulls, NaNs, zero divisors, ties and duplicates. They are also skewed: one
applicant, one loan and one duplicated report each account for about a third of their table.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from riskloom.sources.schemas import APPLICATION_FIELDS
from tests.support import write_table

NAN = float("nan")
HOT_APPLICANT, HOT_LOAN = 7, 1000
START_TIME = datetime(2025, 3, 1)
STATUSES = ["0", "0", "0", "C", "X", "1", "1", "2", "3", "4", "5", None]
INVALID_STATUSES = ["x", " 1", "", "1.5", "-1", "6", "\N{FULLWIDTH DIGIT ONE}"]

COLUMN_CHOICES = {
    "name_contract_type": ["Loan", None],
    "code_gender": ["F", "F", "F", "M", "XNA", None],
    "name_education_type": ["School"] * 8 + ["school", "School ", "College", None],
    "organization_type": ["XNA", "Shop", "Shop", "Farm, small", None],
    "occupation_type": ["Clerk"] * 6 + ["Café", "Café", "Guard", None, None],
    "reg_city_not_work_city": [0, 0, 0, 1, None],
    "cnt_children": [0, 1, 2, -1, None],
    "cnt_fam_members": [0.0, -0.0, 1.0, 2.0, 4.0, None],
    "days_birth": [-14001, -14000, -9000, -21000, 0, None],
    "days_employed": [-2001, -2000, -30, 0, 365000, None],
    "days_id_publish": [-4000, -12, 0, None],
    "days_last_phone_change": [0.0, -0.0, -500.0, -20.0, NAN],
    "years_build_avg": [0.1, None],
    "elevators_avg": [None, NAN],
    "officer_note": [
        None,
        None,
        ' a "b", \\" c\\',
        "line\nbreak",
        "cr\r\nlf\r",
        "#1 ж ",
        '"',
    ],
}


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all input tables except the raw CSV records."""
    rng = random.Random(5)
    train = [
        _make_application(rng, i) | {"target": int(rng.random() < 0.2)}
        for i in range(-3, 260)
    ]
    train[0] |= {
        "amt_income_total": 1e12,
        "amt_credit": 9e7,
        "occupation_type": "Clerk",
    }
    train[1] |= {
        "name_education_type": "Leaver",
        "code_gender": "M",
        "occupation_type": "Loner",
    }
    write_table(data_dir, "application_train", train)
    write_table(
        data_dir,
        "application_test",
        [_make_application(rng, i) for i in range(260, 320)],
    )

    loans = [_make_loan(rng, loan_id) for loan_id in range(HOT_LOAN, 1300)]
    loans[0]["sk_id_curr"] = HOT_APPLICANT
    joint_loans = [loan | {"sk_id_curr": rng.randrange(100)} for loan in loans[:20]]
    write_table(
        data_dir,
        "bureau",
        _shuffle_rows(rng, loans + joint_loans + loans[:15] + [loans[5]] * 40),
    )

    reported_loan_ids = [*range(1001, 1200), *range(1290, 1310), *[HOT_LOAN] * 220]
    balances = [
        _make_balance(rng, rng.choice(reported_loan_ids), STATUSES) for _ in range(3000)
    ]
    duplicates = [{"sk_id_bureau": 1001, "months_balance": -2, "status": "1"}] * 1500
    write_table(data_dir, "bureau_balance", _shuffle_rows(rng, balances + duplicates))

    reports = [
        _make_report(rng, report_id, rng.choice(reported_loan_ids))
        for report_id in range(300)
    ]
    replays = reports[:30] + reports[:1] * 150
    write_table(data_dir, "balance_updates", _shuffle_rows(rng, reports + replays))

    applicant_ids = [HOT_APPLICANT] * 170 + list(range(340))
    updates = [
        _make_submission(rng, update_id, rng.choice(applicant_ids))
        for update_id in range(150)
    ]
    updates[1]["sk_id_curr"] = train[1]["sk_id_curr"]
    write_table(
        data_dir, "application_updates", _shuffle_rows(rng, updates + updates[:20])
    )


def _random_amount(rng: random.Random) -> float | None:
    typical_amounts = [rng.randrange(8000) / 8 for _ in range(5)]
    return rng.choice([None, NAN, 0.0, 500.0, 500.0, *typical_amounts])


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(hours=12 * rng.randrange(8))


def _make_application(rng: random.Random, applicant_id: int) -> dict:
    return {"sk_id_curr": applicant_id} | {
        name: (
            rng.choice(COLUMN_CHOICES[name])
            if name in COLUMN_CHOICES
            else _random_amount(rng)
        )
        for name in APPLICATION_FIELDS
    }


def _make_submission(rng: random.Random, update_id: int, applicant_id: int) -> dict:
    return _make_application(rng, applicant_id) | {
        "update_id": update_id,
        "submitted_at": _random_timestamp(rng),
    }


def _make_loan(rng: random.Random, loan_id: int) -> dict:
    is_hot_key = rng.random() < 0.35
    return {
        "sk_id_bureau": loan_id,
        "sk_id_curr": HOT_APPLICANT if is_hot_key else rng.randrange(0, 340, 3),
        "credit_active": rng.choice(
            ["open", " OPEN ", "closed", "Closed", "sold", None]
        ),
        "credit_type": rng.choice(["Card", "CARD ", "Car", None]),
        "days_credit": rng.choice(
            [-900, -300, -45, -1] + ([] if is_hot_key else [None])
        ),
        "amt_credit_sum": (
            rng.randrange(60) * 2.5 if is_hot_key else _random_amount(rng)
        ),
        "amt_credit_sum_debt": rng.choice([_random_amount(rng), -20.0]),
    }


def _make_balance(rng: random.Random, loan_id: int, statuses: list) -> dict:
    month = rng.choice(
        [None, 2, 1, *range(-14, 1), -24, -25, -36, -37, *range(-65, -59), -127]
    )
    return {
        "sk_id_bureau": loan_id,
        "months_balance": month,
        "status": rng.choice(statuses),
    }


def _make_report(rng: random.Random, report_id: int, loan_id: int) -> dict:
    reported_at = _random_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 12, 24]), microseconds=rng.choice([0, 0, 1]))
    return _make_balance(rng, loan_id, STATUSES * 3 + INVALID_STATUSES) | {
        "report_id": report_id,
        "reported_at": reported_at,
        "received_at": reported_at + delay,
    }


def _shuffle_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows, len(rows))
