"""Graph jobs on DataFrames: connected components and weighted PageRank.

Both are iterative: each round is a few joins and aggregations over edge or
incidence tables, the driver only loops over rounds and reads one number per
check, and lineage is cut with reliable checkpoints every few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.warehouse import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of an undirected edge list (src, dst).

    The component is the smallest vertex id (texts in binary order). Each
    round takes the smallest label among neighbours, then jumps every label to
    its own label (pointer jumping), which shortens long chains quickly; it
    ends when a round changes nothing. A round's labels are checkpointed with
    a mark of what changed, so the test reads them and computes nothing again.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adj = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(adj.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("_near")).select(
        "vertex", F.least("vertex", "_near").alias("label"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        now = labels.select("vertex", "label")
        # Only labels that moved in the last round have anything new to offer.
        offered = adj.join(labels.where("moved"), adj["dst"] == labels["vertex"]).select(
            F.col("src").alias("vertex"), "label", F.lit(None).cast(now.schema["label"].dataType).alias("old"))
        merged = offered.unionByName(now.withColumn("old", F.col("label"))).groupBy("vertex").agg(
            F.min("label").alias("label"), F.max("old").alias("old"))
        target = now.select(F.col("vertex").alias("_v"), F.col("label").alias("_jump"))
        labels = cut_lineage(merged.join(target, F.col("label") == F.col("_v"), "left").select(
            "vertex", F.least("label", "_jump").alias("label"), (F.least("label", "_jump") != F.col("old")).alias("moved")))
    return labels.select("vertex", F.col("label").alias("component"))


def _star_edges(rows: DataFrame, node: str, group_key) -> DataFrame:
    """Link each node of a group to the group's smallest node: linear in the group, no pairs."""
    keyed = rows.select(F.col(node).alias("_node"), group_key.alias("_g")).where(F.col("_g").isNotNull())
    hubs = keyed.groupBy("_g").agg(F.min("_node").alias("_hub"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(hubs, "_g").where(F.col("_node") != F.col("_hub")).select(
        F.col("_node").alias("src"), F.col("_hub").alias("dst"))


def member_identity_clusters(members: DataFrame) -> DataFrame:
    """Members that look like one person: shared normalized email, or shared name, birth date and ZIP.

    Each rule links the members of a group to the group's smallest member,
    and clusters are the connected components of all links.
    """
    email = F.lower(F.trim(F.col("email")))
    by_email = _star_edges(members, "member_id", F.when(email != "", email))
    identity = F.when(
        F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull() & F.col("zip_code").isNotNull(),
        F.struct(F.lower(F.trim(F.col("last_name"))).alias("n"), F.col("date_of_birth").alias("d"),
                 F.col("zip_code").alias("z")),
    )
    by_identity = _star_edges(members, "member_id", identity)
    comps = connected_components(by_email.unionByName(by_identity))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("member_id"), F.col("component").alias("cluster_id"), "cluster_size")


def provider_rank(
    claims: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, check_every: int = 5
) -> DataFrame:
    """Weighted PageRank of providers linked by shared patients, without building provider pairs.

    With w(p, q) the number of patients p and q share, the update
    sum_q s(q) w(p, q) / W(q) equals, over the patients m of p, the sum of
    s(q)/W(q) over m's other providers. So each round aggregates the
    patient-provider incidence twice (per patient, then per provider) and the
    work stays linear in the incidence, even for patients seen by many providers.
    Rounds go on until no score moves by more than ``tolerance`` of itself,
    which a damping below 1 brings about.
    """
    inc = claims.where(F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()).select(
        "patient_id", "provider_id").distinct()
    per_patient = inc.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    shared = cut_lineage(inc.join(per_patient, "patient_id"))
    nodes = cut_lineage(shared.groupBy("provider_id").agg(
        F.sum(F.col("_k") - 1).cast("double").alias("_w"), F.count(F.lit(1)).cast("double").alias("_np")))
    n = nodes.count()
    if n == 0:
        return nodes.select("provider_id", F.lit(0.0).alias("rank_score"))
    base = (1.0 - damping) / n
    scores = nodes.select("provider_id", F.lit(1.0 / n).alias("s"))
    for round_no in count(1):
        share = scores.join(nodes, "provider_id").select("provider_id", (F.col("s") / F.col("_w")).alias("_c"), "_np")
        per_m = shared.join(share.select("provider_id", "_c"), "provider_id").groupBy("patient_id").agg(
            F.sum("_c").alias("_sm"))
        per_p = shared.join(per_m, "patient_id").groupBy("provider_id").agg(F.sum("_sm").alias("_t"))
        new = per_p.join(share, "provider_id").select(
            "provider_id", (F.lit(base) + F.lit(damping) * (F.col("_t") - F.col("_np") * F.col("_c"))).alias("s"))
        if round_no % check_every:
            scores = new
            continue
        # Old and new scores share one checkpoint, so the test computes no round again.
        both = cut_lineage(new.join(scores.withColumnRenamed("s", "_old"), "provider_id"))
        delta = both.agg(F.max(F.abs(F.col("s") - F.col("_old")) / F.col("_old")).alias("d")).first().d
        scores = both.select("provider_id", "s")
        if delta is None or delta < tolerance:
            break
    return scores.select("provider_id", F.col("s").alias("rank_score"))


def _sharing(pairs: DataFrame, seen: DataFrame, sizes: DataFrame, least: int) -> DataFrame:
    """The (src, dst) pairs of providers that have at least ``least`` patients in common.

    The patients of the smaller provider are looked up at the larger one.
    """
    size = {side: sizes.select(F.col("provider_id").alias(f"_{side}"), F.col("size").alias(f"_{side}_size")) for side in ("src", "dst")}
    sized = pairs.join(size["src"], F.col("src") == F.col("_src")).join(size["dst"], F.col("dst") == F.col("_dst"))
    swap = F.col("_src_size") > F.col("_dst_size")
    asked = sized.select(F.when(swap, F.col("dst")).otherwise(F.col("src")).alias("small"),
                         F.when(swap, F.col("src")).otherwise(F.col("dst")).alias("large")).distinct()
    own = seen.select("patient_id", F.col("provider_id").alias("small"))
    there = seen.select("patient_id", F.col("provider_id").alias("large"))
    return asked.join(own, "small").join(there, ["patient_id", "large"]).groupBy("small", "large").agg(
        F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least).select(
        F.col("small").alias("src"), F.col("large").alias("dst"))


def shared_patient_components(claims: DataFrame, min_shared: int = 25) -> DataFrame:
    """Groups of providers linked by at least ``min_shared`` common patients, across chains of links.

    Patients are put in order by how few providers they have. Two providers
    with enough patients in common then share one outside the last
    ``min_shared`` - 1 of either, so only those rare patients propose pairs,
    and patients whom nearly everyone has seen propose none. Each first
    proposes its providers with the largest of them, which joins most of what
    belongs together; further pairs are counted only between components.
    """
    seen = cut_lineage(claims.where(F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()).select(
        "patient_id", "provider_id").distinct())
    sizes = cut_lineage(seen.groupBy("provider_id").agg(F.count(F.lit(1)).alias("size")))
    spread = seen.groupBy("patient_id").agg(F.count(F.lit(1)).alias("providers"))
    commonest = Window.partitionBy("provider_id").orderBy(F.desc("providers"), F.desc("patient_id"))
    last = seen.join(spread, "patient_id").withColumn("_rank", F.row_number().over(commonest)).where(
        F.col("_rank") < min_shared).select("patient_id", "provider_id")
    rare = cut_lineage(seen.join(last, ["patient_id", "provider_id"], "left_anti").join(sizes, "provider_id"))

    hubs = rare.groupBy("patient_id").agg(F.max(F.struct("size", "provider_id")).getField("provider_id").alias("dst"))
    first = rare.join(hubs, "patient_id").where(F.col("provider_id") != F.col("dst")).select(
        F.col("provider_id").alias("src"), "dst").distinct()
    links = cut_lineage(_sharing(first, seen, sizes, min_shared))
    found = connected_components(links)
    placed = rare.join(found, F.col("provider_id") == F.col("vertex"), "left").select(
        "patient_id", "provider_id", F.coalesce("component", "provider_id").alias("component"))
    other = placed.select("patient_id", F.col("provider_id").alias("dst"), F.col("component").alias("_component"))
    between = placed.join(other, "patient_id").where(
        (F.col("component") < F.col("_component"))).select(F.col("provider_id").alias("src"), "dst").distinct()
    more = cut_lineage(_sharing(between, seen, sizes, min_shared))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))
    members = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(members, "component").select(
        F.col("vertex").alias("provider_id"), F.col("component").alias("component_id"), "component_size")
