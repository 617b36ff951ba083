"""Customer identities: customers linked transitively by shared contact values.

Links are equalities of a normalised contact value, so the graph is bipartite:
customers on one side, contact values (``email:<text>``, ``phone:<digits>``) on the
other.  ``components`` contracts it: in each round every component joins the smallest
one it shares a value with, chains of such joins are shortened by half, and links
inside a component are dropped.  Only values with several owners are carried along,
and the number of rounds grows with the logarithm of a component's size, so the loop
runs until no link is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changehouse.functions.text import normalize_email, phone_digits
from changehouse.session import stored


def contact_edges(customers: DataFrame) -> DataFrame:
    """(customer, contact value) pairs from non-empty normalised emails and phone digits."""
    email = normalize_email(F.col("email"))
    phone = phone_digits(F.col("phone_number"))
    values = F.array(
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("email:"), email)),
        F.when(phone.isNotNull() & (phone != ""), F.concat(F.lit("phone:"), phone)),
    )
    edges = customers.select(F.col("customer_alternate_key").alias("node"), F.explode(values).alias("value"))
    return edges.where(F.col("value").isNotNull()).distinct()


def _linking(edges: DataFrame) -> DataFrame:
    """Edges of values that still have several owners, with the smallest owner in ``low``."""
    owners = edges.groupBy("value").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    return edges.join(owners.where("low < high").select("value", "low"), "value")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``node``) with the smallest node of its component.

    ``edges`` links nodes to shared values (columns ``node``, ``value``).
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    links = stored(_linking(edges.select("node", "value").distinct()))
    while not links.isEmpty():
        joins = links.groupBy("node").agg(F.min("low").alias("into")).where("into < node")
        further = joins.select(F.col("node").alias("into"), F.col("into").alias("_further"))
        joins = stored(joins.join(further, "into", "left").select("node", F.coalesce("_further", "into").alias("into")))
        moved = links.select("node", "value").join(joins, "node", "left").select(F.coalesce("into", "node").alias("node"), "value")
        links = stored(_linking(moved.distinct()))
        renamed = joins.select(F.col("node").alias("label"), "into")
        labels = stored(labels.join(renamed, "label", "left").select("node", F.coalesce("into", "label").alias("label")))
    return labels


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Each current customer with its cluster id (smallest key in the component) and cluster size."""
    nodes = customers.select(F.col("customer_alternate_key").alias("node"))
    labels = components(nodes, contact_edges(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node").alias("customer_alternate_key"), F.col("label").alias("cluster_id"), "cluster_size"
    )
