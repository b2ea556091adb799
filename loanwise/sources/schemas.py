"""Declared schemas of the twelve raw source tables.

Ids are bigint, money is decimal(18,2), times are zone-less timestamps and
0/1 flags are int.  Every column is nullable: the tables are raw feeds and
the operators treat NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S = T.LongType(), T.IntegerType(), T.StringType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "loans": _struct(
        ("loan_id", L), ("customer_id", L), ("applicant_id", L), ("funded_amount", MONEY),
        ("funding_date", TS), ("is_cycled", I), ("is_fpd", I), ("is_zpd", I), ("loan_type", S),
        ("loan_status", S), ("source", S), ("advertisement", S), ("affiliate", S),
        ("principal_paid", MONEY), ("payments_amount", MONEY),
    ),
    "applicants": _struct(
        ("applicant_id", L), ("ssn", S), ("app_status", S), ("migration_type", S), ("created_at", TS),
    ),
    "customers": _struct(
        ("customer_id", L), ("dob", T.DateType()), ("pay_frequency", S),
        ("emails", T.ArrayType(S, True)), ("created_at", TS),
    ),
    "employments": _struct(
        ("employer_id", L), ("customer_id", L), ("is_enabled", I), ("salary", MONEY),
        ("job_years", I), ("job_months", I), ("employer_name", S), ("work_department", S),
    ),
    "addresses": _struct(
        ("address_id", L), ("customer_id", L), ("is_enabled", I), ("state", S),
        ("residence_type", S), ("city", S), ("zip_code", S),
    ),
    "bank_accounts": _struct(
        ("bank_account_id", L), ("customer_id", L), ("is_enabled", I), ("bank_name", S),
        ("account_years", I), ("account_months", I),
    ),
    "leads": _struct(
        ("lead_id", L), ("applicant_id", L), ("lead_date", TS), ("bank_behavior_score", I),
        ("credit_risk_score", I),
    ),
    "payments": _struct(
        ("payment_id", L), ("loan_id", L), ("period", I), ("scheduled_payment", MONEY),
        ("return_code", S), ("payment_date", TS),
    ),
    "snapshots": _struct(
        ("customer_id", L), ("loan_id", L), ("snapshot_date", TS), ("bucket_name", S),
        ("days_since_due", I), ("current_period", I), ("last_balance", MONEY), ("loan_status", S),
    ),
    "bureau_responses": _struct(
        ("response_id", L), ("applicant_id", L), ("store_id", S), ("risk_score", I),
        ("response", S), ("created_at", TS),
    ),
    "inquiries": _struct(
        ("inquiry_id", L), ("service_id", I), ("requested_at", TS), ("request_json", S),
        ("response_detail", S),
    ),
    "score_requests": _struct(("request_id", L), ("received_at", TS), ("payload", S)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
