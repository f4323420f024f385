"""Facility identity: recovering ids by name and grouping facility rows.

Names are compared after normalisation (trimmed, inner white space collapsed,
case folded); blank names never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parse import normalise_name
from wardbook.session import cut_lineage


def facility_name_reconciliation(raw: DataFrame, raw_facility: DataFrame) -> DataFrame:
    """Discharge lines with an unknown facility id, matched to a facility by name.

    The fact is first reduced to counts per (facility_id, facility_name), so
    the anti-join against known ids and the name lookup run on a relation
    bounded by the distinct id and name pairs, not by the discharge rows.
    """
    pairs = raw.groupBy("facility_id", "facility_name").agg(F.count(F.lit(1)).alias("n"))
    known = raw_facility.select("facility_id").where(F.col("facility_id").isNotNull()).distinct()
    unknown = pairs.join(known, "facility_id", "left_anti")
    per_name = unknown.groupBy("facility_id", normalise_name("facility_name").alias("normalised_name")).agg(
        F.sum("n").alias("rows")
    )
    ids_by_name = (
        raw_facility.where(F.col("facility_id").isNotNull())
        .select(normalise_name("facility_name").alias("normalised_name"), "facility_id")
        .where(F.col("normalised_name").isNotNull())
        .groupBy("normalised_name")
        .agg(F.count_distinct("facility_id").alias("ids"), F.min("facility_id").alias("only_id"))
        .where(F.col("ids") == 1)
        .select("normalised_name", F.col("only_id").alias("matched_facility_id"))
    )
    return per_name.join(ids_by_name, "normalised_name", "left").select(
        "facility_id", "normalised_name", "rows", "matched_facility_id"
    )


def facility_entity_groups(raw_facility: DataFrame) -> DataFrame:
    """Connected groups of facility ids linked by certificate number or name.

    Ids and link values (certificates, normalised names) form a bipartite
    graph. Every id starts labelled with itself. In each round every link value
    offers the smallest label that its ids know of to these ids and to the ids
    they are labelled with, and every id takes over its label's own label. So
    whole groups merge at once, and a long chain takes few rounds. Rounds repeat
    until no label changes, so the result is exact for any graph; the labels are
    checkpointed every round so that the plan does not grow. The final label is
    the smallest id of the component.
    """
    ids = raw_facility.select("facility_id").where(F.col("facility_id").isNotNull()).distinct()
    cert = raw_facility.select(
        "facility_id", F.concat(F.lit("cert:"), F.col("operating_certificate_number")).alias("link")
    )
    name = raw_facility.select("facility_id", F.concat(F.lit("name:"), normalise_name("facility_name")).alias("link"))
    links = cut_lineage(
        cert.unionByName(name).where(F.col("facility_id").isNotNull() & F.col("link").isNotNull()).distinct()
    )
    itself = F.col("facility_id")
    labels = cut_lineage(ids.select("facility_id", itself.alias("label"), itself.alias("above")))
    while True:
        known = links.join(labels, "facility_id")
        least = known.groupBy("link").agg(F.min("above").alias("offer"))
        offers = known.join(least, "link").select(F.explode(F.array("facility_id", "label")).alias("facility_id"), "offer")
        lowered = offers.groupBy("facility_id").agg(F.min("offer").alias("offer"))
        updated = labels.join(lowered, "facility_id", "left").select(
            "facility_id", F.least("above", "offer").alias("label"), (F.least("above", "offer") != F.col("label")).alias("changed")
        )
        parents = updated.select(F.col("facility_id").alias("label"), F.col("label").alias("above"))
        labels = cut_lineage(updated.join(parents, "label"))
        if labels.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("facility_id", F.col("label").alias("group_id"), "group_size")
