"""Customers linked through shared services, as connected components.

Every service links all customers that ever appeared on it, so each service
is a star: its customers point at the service's least customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.predicates import is_real_customer
from eventstate.operators.components import connected_components


def customer_edges(prov: DataFrame) -> DataFrame:
    """Edges (a, b) between customers sharing a service, as a star per service."""
    pairs = prov.where(F.col("service_id").isNotNull() & is_real_customer("customer_id")).select(
        "service_id", "customer_id"
    ).distinct()
    hub = pairs.groupBy("service_id").agg(F.min("customer_id").alias("hub"))
    return pairs.join(hub, "service_id").select(F.col("customer_id").alias("a"), F.col("hub").alias("b"))


def linked_customer_groups(prov: DataFrame) -> DataFrame:
    """Each real customer with its group (least customer id in its component) and group size."""
    customers = prov.where(is_real_customer("customer_id")).select(F.col("customer_id").alias("node")).distinct()
    labels = connected_components(customer_edges(prov))
    full = customers.join(labels, "node", "left").select(
        F.col("node").alias("customer_id"), F.coalesce("label", "node").alias("group_id")
    )
    sizes = full.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return full.join(sizes, "group_id").select("customer_id", "group_id", "size")
