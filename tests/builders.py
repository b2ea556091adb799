"""Small made-up source tables for join and pipeline tests (all values invented)."""

import datetime as dt
from decimal import Decimal

from loanwise.sources.schemas import SOURCE_SCHEMAS


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def loan(loan_id, applicant_id, customer_id, funded="2021-10-20", **kw):
    row = dict(loan_id=loan_id, applicant_id=applicant_id, customer_id=customer_id, loan_type="New Loan",
               loan_status="Active", funding_date=dt.datetime.fromisoformat(funded), funded_amount=Decimal("500.00"),
               is_fpd=0, affiliate="A1")
    row.update(kw)
    return row


def money(x):
    return None if x is None else Decimal(str(x))
