"""Customer records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graphs import connected_components
from ..functions.rows import conform
from ..session import checkpointed


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Each customer_id with its person: the smallest id reachable over shared emails and phones.

    Emails compare without outer spaces and case, phones by their last ten
    digits.  A missing or blank email and a shorter phone link nobody.  All
    customers of one email or phone are linked to the smallest of them, so a
    contact shared by very many gives one link each, not all pairs.
    """
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).alias("value")),
    )).alias("c")).select("customer_id", "c.*").where("value is not null").distinct()
    smallest = contacts.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.count("*").alias("n"))
    links = contacts.join(smallest.where("n > 1"), ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    people = (
        customers.select("customer_id").distinct()
        .join(connected_components(links).withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    )
    sizes = people.groupBy("person_id").agg(F.count("*").alias("num_customers"))
    return conform(people.join(sizes, "person_id"), "customer_id bigint, person_id bigint, num_customers bigint")


def _clean(text: str) -> Column:
    """Text without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def merge_customer_records(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One clean record per person, with the number of their orders.

    Each column takes its newest known value by itself: that of the row with the
    latest ``signup_at``, so a person whose last record lacks an email keeps the
    one before it.  A pick is a maximum, which collapses repeated rows before
    anything is shuffled.  Orders are counted per customer first and then per
    person; repeated rows of ``orders`` change nothing.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    words = F.transform(F.split(F.lower(_clean("city")), " "), lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.substr(w, F.lit(2))))
    values = {
        "full_name": F.nullif(F.concat_ws(" ", _clean("first_name"), _clean("last_name")), F.lit("")),
        "email": F.lower(_clean("email")),
        "phone": F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))),
        "city": F.array_join(words, " "),
    }
    people = checkpointed(resolve_customer_identities(customers))
    newest = {name: F.max(F.when(value.isNotNull(), F.struct("signup_at", value.alias("value"))))["value"].alias(name)
              for name, value in values.items()}
    bought = orders.groupBy("customer_id").agg(F.countDistinct("order_id").alias("num_orders"))
    counted = people.join(bought, "customer_id", "left").groupBy("person_id").agg(
        F.count("*").alias("num_customers"), F.coalesce(F.sum("num_orders"), F.lit(0)).alias("num_orders"))
    records = customers.join(people.select("customer_id", "person_id"), "customer_id").groupBy("person_id").agg(
        *newest.values(), F.min("signup_at").alias("first_signup_at"))
    return conform(records.join(counted, "person_id"),
                   "person_id bigint, num_customers bigint, full_name string, email string, phone string, city string, "
                   "first_signup_at timestamp_ntz, num_orders bigint")
