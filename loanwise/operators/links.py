"""Applications that belong together because they share a person's details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators.components import connected_components
from loanwise.session import stored


def shared_details(applicants: DataFrame, loans: DataFrame, customers: DataFrame) -> DataFrame:
    """``(applicant_id, kind, detail)``: the ssn, customers and e-mail addresses of each application.

    An application has the customers of all its loans and their addresses.
    Empty values, and addresses without ``@``, are left out.
    """
    ssn = F.regexp_replace("ssn", "[- ]", "")
    known = applicants.select("applicant_id")
    owners = loans.select("applicant_id", "customer_id").where(F.col("customer_id").isNotNull()).distinct().join(known, "applicant_id")
    address = F.lower(F.trim("address"))
    emails = customers.select("customer_id", F.explode("emails").alias("address")).select("customer_id", address.alias("detail"))
    return (
        applicants.select("applicant_id", F.lit("ssn").alias("kind"), ssn.alias("detail")).where("detail <> ''")
        .unionByName(owners.select("applicant_id", F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("detail")))
        .unionByName(owners.join(emails.where(F.col("detail").contains("@")), "customer_id")
                     .select("applicant_id", F.lit("email").alias("kind"), "detail"))
        .distinct()
    )


def linked_applicants(applicants: DataFrame, loans: DataFrame, customers: DataFrame) -> DataFrame:
    """``(applicant_id, group_id, group_size)``: applications linked by shared details, directly or through others.

    All who share a detail are linked to the smallest id among them, so a
    detail of very many applications gives as many links, not their square.
    """
    details = stored(shared_details(applicants, loans, customers), "shared-details")
    first = details.groupBy("kind", "detail").agg(F.min("applicant_id").alias("first"), F.max("applicant_id").alias("last"))
    links = details.join(first.where("first < last"), ["kind", "detail"]).select(
        F.col("first").alias("a"), F.col("applicant_id").alias("b"))
    groups = connected_components(links).withColumnRenamed("id", "applicant_id")
    placed = applicants.select("applicant_id").join(groups, "applicant_id", "left").select(
        "applicant_id", F.coalesce("class_id", "applicant_id").alias("group_id"))
    return placed.join(placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select(
        "applicant_id", "group_id", "group_size")
