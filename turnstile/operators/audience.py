"""Events linked by shared buyers, and buyers by shared addresses: connected components by label propagation.

Events and buyer emails form a bipartite graph (one edge per distinct
email-event pair), so no event pairs are ever materialized. Each round every
email takes the smallest label of its events and every event the smallest
label of its emails; both steps are grouped ``min`` aggregates with partial
aggregation, so a buyer of thousands of events or an event with millions of
buyers is reduced inside each partition before shuffling. Each round then
also lets every event take its label's own label (pointer jumping), so long
chains of shared buyers collapse in a number of rounds that grows with the
logarithm of the chain length instead of the length. Rounds repeat until no
label changes. Lineage is cut every round by storing the labels as Parquet
under the session's checkpoint directory. Buyers known under several emails are
linked the same way, with phone numbers in the place of emails and emails in that of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize, release


def smallest_linked(links: DataFrame) -> DataFrame:
    """Per ``member``: the smallest member reachable through shared ``tie`` values, as ``label``.

    ``links`` holds distinct (member, tie) rows; a NULL tie links nothing. It is
    read in every round, so it should be a stored table.
    """
    ties = links.where(F.col("tie").isNotNull())
    stored = materialize(links.select("member", F.col("member").alias("label")).distinct(), "linked-labels")
    labels = stored
    while True:
        tie_label = ties.join(labels, "member").groupBy("tie").agg(F.min("label").alias("label"))
        member_label = ties.join(tie_label, "tie").groupBy("member").agg(F.min("label").alias("reached"))
        stepped = (labels.join(member_label, "member", "left")
                   .select("member", "label",
                           F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("step")))
        hop = stepped.select(F.col("member").alias("_hop_member"), F.col("step").alias("_hop_label"))
        updated = materialize(
            stepped.join(hop, stepped["step"] == hop["_hop_member"], "left")
            .select("member", "label",
                    F.least(F.col("step"), F.coalesce(F.col("_hop_label"), F.col("step"))).alias("new")),
            "linked-labels")
        changed = updated.where(F.col("new") < F.col("label")).limit(1).count()
        release(stored)
        stored, labels = updated, updated.select("member", F.col("new").alias("label"))
        if changed == 0:
            return labels


def audience_components(features: DataFrame) -> DataFrame:
    """Per event: the smallest event id reachable through shared buyers, and the component's size."""
    visits = materialize(features.where(F.col("event_id").isNotNull())
                         .select(F.col("event_id").alias("member"), F.col("email").alias("tie")).distinct(), "audience-visits")
    labels = smallest_linked(visits)
    release(visits)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("member").alias("event_id"), F.col("label").alias("component_id"), "component_size"))


def buyer_identities(orders: DataFrame) -> DataFrame:
    """Per distinct email and phone: the buyer they belong to, and the orders placed with them.

    A buyer is all emails and phones linked by orders that hold both, and is named
    by the smallest email, or the phone where there is none.
    """
    def cleaned(name: str):
        trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
        return F.when(trimmed != "", trimmed)

    contacts = materialize(
        orders.select(F.lower(cleaned("email")).alias("email"), cleaned("phone").alias("phone"))
        .where(F.col("email").isNotNull() | F.col("phone").isNotNull())
        .groupBy("email", "phone").agg(F.count(F.lit(1)).alias("orders")), "buyer-contacts")
    links = contacts.where(F.col("email").isNotNull()).select(F.col("email").alias("member"), F.col("phone").alias("tie"))
    by_email = smallest_linked(links).withColumnsRenamed({"member": "email", "label": "email_buyer"})
    by_phone = (links.where(F.col("tie").isNotNull()).withColumnsRenamed({"member": "email", "tie": "phone"})
                .join(by_email, "email").groupBy("phone").agg(F.min("email_buyer").alias("phone_buyer")))
    return (contacts.join(by_email, "email", "left").join(by_phone, "phone", "left")
            .select("email", "phone", F.coalesce("email_buyer", "phone_buyer", "phone").alias("buyer_id"), "orders"))
