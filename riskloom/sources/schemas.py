"""Input table schemas. Day and month offsets count back from the application date."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICANT = "sk_id_curr"
LOAN = "sk_id_bureau"
MONTH = "months_balance"
STATUS = "status"
TARGET = "target"

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIMESTAMP = TimestampNTZType()

APPLICATION_FIELDS = {
    "name_contract_type": _TEXT,
    "code_gender": _TEXT,
    "name_education_type": _TEXT,
    "organization_type": _TEXT,
    "occupation_type": _TEXT,
    "reg_city_not_work_city": _INT,
    "cnt_children": _INT,
    "cnt_fam_members": _DOUBLE,
    "amt_income_total": _DOUBLE,
    "amt_credit": _DOUBLE,
    "amt_annuity": _DOUBLE,
    "amt_goods_price": _DOUBLE,
    "amt_req_credit_bureau_year": _DOUBLE,
    "days_birth": _INT,
    "days_employed": _INT,
    "days_registration": _DOUBLE,
    "days_id_publish": _INT,
    "days_last_phone_change": _DOUBLE,
    "own_car_age": _DOUBLE,
    "ext_source_1": _DOUBLE,
    "ext_source_2": _DOUBLE,
    "ext_source_3": _DOUBLE,
    "apartments_avg": _DOUBLE,
    "basementarea_avg": _DOUBLE,
    "nonlivingarea_avg": _DOUBLE,
    "years_build_avg": _DOUBLE,
    "elevators_avg": _DOUBLE,
    "officer_note": _TEXT,
}

NUMERIC_COLUMNS = tuple(
    name for name, dtype in APPLICATION_FIELDS.items() if dtype != _TEXT
)
TEXT_COLUMNS = tuple(
    name for name, dtype in APPLICATION_FIELDS.items() if dtype == _TEXT
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


SCHEMAS = {
    "application_train": _build_schema(
        sk_id_curr=_BIGINT, target=_INT, **APPLICATION_FIELDS
    ),
    "application_test": _build_schema(sk_id_curr=_BIGINT, **APPLICATION_FIELDS),
    "application_updates": _build_schema(
        update_id=_BIGINT,
        submitted_at=_TIMESTAMP,
        sk_id_curr=_BIGINT,
        **APPLICATION_FIELDS
    ),
    "application_csv": _build_schema(
        file_name=_TEXT, record_no=_BIGINT, record_text=_TEXT
    ),
    "bureau": _build_schema(
        sk_id_bureau=_BIGINT,
        sk_id_curr=_BIGINT,
        credit_active=_TEXT,
        credit_type=_TEXT,
        days_credit=_INT,
        amt_credit_sum=_DOUBLE,
        amt_credit_sum_debt=_DOUBLE,
    ),
    "bureau_balance": _build_schema(
        sk_id_bureau=_BIGINT, months_balance=_INT, status=_TEXT
    ),
    "balance_updates": _build_schema(
        report_id=_BIGINT,
        sk_id_bureau=_BIGINT,
        months_balance=_INT,
        status=_TEXT,
        reported_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
    ),
}


def select_schema_fields(table: str, *names: str) -> StructType:
    """Return an input table's schema restricted to the named fields."""
    return StructType([SCHEMAS[table][name] for name in names])
