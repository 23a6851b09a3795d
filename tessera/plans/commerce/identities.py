"""Which shop accounts belong to one person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import email_problem, strip_whitespace
from tessera.operators.graph import connected_components


def customer_identities(customers: DataFrame) -> DataFrame:
    """Per account: ``person_id``, the smallest account id of its person, and the person's
    number of accounts.

    Accounts that share a valid email belong together, directly or through others; white
    space around an email and the case of A to Z don't matter. Each email links its accounts
    to the smallest of them, so a widely shared one adds a link per account, not per pair."""
    email = F.translate(strip_whitespace("email"), ascii_uppercase, ascii_lowercase)
    held = (customers.where(email_problem(strip_whitespace("email")).isNull())
            .select("customer_id", email.alias("email")).distinct())
    hubs = held.groupBy("email").agg(F.min("customer_id").alias("b"))
    people = connected_components(held.join(hubs, "email").select(F.col("customer_id").alias("a"), "b"))
    accounts = (customers.select("customer_id").distinct()
                .join(people.withColumnRenamed("id", "customer_id"), "customer_id", "left")
                .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = accounts.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return accounts.join(sizes, "person_id").select("customer_id", "person_id", "account_count")
