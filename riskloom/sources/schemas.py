"""Schema definitions for the lender's source tables.

An applicant has loans reported to the credit bureau, each with monthly records, and previous
applications with this lender, each with payments and monthly balances. Day and month columns are
offsets from the application date, with negative values in the past.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, BUREAU_LOAN_ID, LOAN_ID)
MONTH = "months_balance"
TARGET = "target"
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

_WHOLE = LongType()
_REAL = DoubleType()
_TEXT = StringType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_APPLICATION_FIELDS = {
    "name_contract_type": _TEXT,
    "name_type_suite": _TEXT,
    "name_income_type": _TEXT,
    "name_education_type": _TEXT,
    "name_housing_type": _TEXT,
    "occupation_type": _TEXT,
    "organization_type": _TEXT,
    "fondkapremont_mode": _TEXT,
    "housetype_mode": _TEXT,
    "wallsmaterial_mode": _TEXT,
    "emergencystate_mode": _TEXT,
    "amt_income_total": _REAL,
    "amt_credit": _REAL,
    "amt_annuity": _REAL,
    "amt_goods_price": _REAL,
    "days_birth": _WHOLE,
    "days_employed": _WHOLE,
    "days_id_publish": _WHOLE,
    "days_phone_change": _WHOLE,
    "region_rating_client": _WHOLE,
    "cnt_children": _WHOLE,
    "cnt_household": _WHOLE,
    "cnt_enquiries_year": _WHOLE,
    "flag_mobile": _WHOLE,
    "flag_email": _WHOLE,
    "flag_guarantor": _WHOLE,
    "own_car_age": _REAL,
    "ext_source_1": _REAL,
    "ext_source_2": _REAL,
    "ext_source_3": _REAL,
    "living_area_avg": _REAL,
    "common_area_avg": _REAL,
    "land_area_avg": _REAL,
    "floors_avg": _REAL,
}

# The eight tables from which features are built.
SOURCE_SCHEMAS = {
    "application_train": _schema(
        sk_id_curr=_WHOLE, target=IntegerType(), **_APPLICATION_FIELDS
    ),
    "application_test": _schema(sk_id_curr=_WHOLE, **_APPLICATION_FIELDS),
    "bureau": _schema(
        sk_id_bureau=_WHOLE,
        sk_id_curr=_WHOLE,
        credit_active=_TEXT,
        credit_currency=_TEXT,
        credit_type=_TEXT,
        days_credit=_WHOLE,
        days_credit_end=_WHOLE,
        days_overdue=_WHOLE,
        amt_credit_sum=_REAL,
        amt_credit_debt=_REAL,
        amt_worst_overdue=_REAL,
    ),
    "bureau_balance": _schema(sk_id_bureau=_WHOLE, months_balance=_WHOLE, status=_TEXT),
    "previous_application": _schema(
        sk_id_prev=_WHOLE,
        sk_id_curr=_WHOLE,
        name_contract_type=_TEXT,
        name_contract_status=_TEXT,
        channel_type=_TEXT,
        name_goods_category=_TEXT,
        amt_application=_REAL,
        amt_credit=_REAL,
        amt_annuity=_REAL,
        amt_down_payment=_REAL,
        cnt_payment=_WHOLE,
        days_decision=_WHOLE,
        days_first_due=_REAL,
    ),
    "installments_payments": _schema(
        sk_id_prev=_WHOLE,
        sk_id_curr=_WHOLE,
        num_instalment_version=_WHOLE,
        num_instalment_number=_WHOLE,
        days_instalment=_WHOLE,
        days_entry_payment=_WHOLE,
        amt_instalment=_REAL,
        amt_payment=_REAL,
    ),
    "pos_cash_balance": _schema(
        sk_id_prev=_WHOLE,
        sk_id_curr=_WHOLE,
        months_balance=_WHOLE,
        cnt_instalment=_REAL,
        cnt_instalment_left=_REAL,
        days_past_due=_WHOLE,
        name_contract_status=_TEXT,
    ),
    "credit_card_balance": _schema(
        sk_id_prev=_WHOLE,
        sk_id_curr=_WHOLE,
        months_balance=_WHOLE,
        amt_balance=_REAL,
        amt_credit_limit=_REAL,
        amt_drawings=_REAL,
        amt_payment=_REAL,
        days_past_due=_WHOLE,
        name_contract_status=_TEXT,
    ),
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "application_csv_lines": _schema(line_id=_WHOLE, file_name=_TEXT, line_text=_TEXT),
    "column_descriptions": _schema(
        entry_id=_WHOLE,
        table_name=_TEXT,
        column_name=_TEXT,
        description=_TEXT,
        special=_TEXT,
    ),
}

SUBMISSION_SCHEMA = _schema(sk_id_curr=_WHOLE, target=_REAL)

APPLICATION_TABLES = ("application_train", "application_test")
LOAN_RECORD_TABLES = (
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    *LOAN_RECORD_TABLES,
)
