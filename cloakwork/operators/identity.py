"""Grouping member records that share an e-mail address or insurance number.

The links form a bipartite graph of members and identifier values, never a list
of member pairs: a value shared by a million members is a million edges, not a
trillion pairs.  Groups are its connected components, found by min-label
propagation with pointer jumping:

1. each member starts with its own id as label;
2. each identifier takes the least label of its members (hash aggregate, combined
   map-side, so a hot identifier costs one row per task);
3. each member takes the least label of its identifiers, then the label of its
   label (pointer jumping halves chains each round);
4. repeat until no label changes.

Labels only decrease and each is a member of the same component, so the loop ends
with every member labelled by its component's smallest id.  Each round's labels
are cut from the lineage with a reliable ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakwork.sources.tables import stored

EMAIL_PATTERN = r"^[^@]+@[^@]*\.[^@]*$"


def normalised_email(c: Column) -> Column:
    """Trimmed, lower-cased e-mail with exactly one '@', text before it and a '.' after it; else NULL."""
    value = F.lower(F.trim(c))
    return F.when(value.rlike(EMAIL_PATTERN), value)


def normalised_sin(c: Column) -> Column:
    """The digits of an insurance number when there are exactly nine; else NULL."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) == 9, digits)


def identity_links(members: DataFrame) -> DataFrame:
    """Distinct ``(member_id, link)`` edges; ``link`` is a tagged normalised identifier."""
    email = normalised_email(F.col("email"))
    sin = normalised_sin(F.col("sin"))
    links = F.array_compact(F.array(
        F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(sin.isNotNull(), F.concat(F.lit("s:"), sin)),
    ))
    return (
        members.select("member_id", F.explode(links).alias("link"))
        .where(F.col("member_id").isNotNull())
        .distinct()
    )


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, group_id`` where group_id is the least node id of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node, link`` (bipartite).
    """
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    edges = edges.select("node", "link").checkpoint(eager=True)
    while True:
        # Stored, so that the join with the edges can split a link that many members share.
        link_min = stored(edges.join(labels, "node").groupBy("link").agg(F.min("label").alias("link_label")), "link-labels")
        node_min = edges.join(link_min, "link").groupBy("node").agg(F.min("link_label").alias("via_link"))
        stepped = labels.join(node_min, "node", "left").select(
            "node", F.least("label", F.coalesce("via_link", "label")).alias("label"))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("parent_label", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def member_identity_groups(members: DataFrame) -> DataFrame:
    """``member_id, group_id, group_size`` for every distinct member."""
    nodes = members.select(F.col("member_id").alias("node")).where(F.col("node").isNotNull())
    edges = identity_links(members).select(F.col("member_id").alias("node"), "link")
    groups = connected_groups(nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(
        F.col("node").alias("member_id"), "group_id", "group_size")
