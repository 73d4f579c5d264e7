"""Connected components over an edge list, and the two groupings built on it.

Components are found by hooking and pointer jumping: every node starts
labelled by its own id. In each round a node takes the smallest label among
itself and its neighbours and also passes that label on to the node its old
label names, so a whole chain learns of a smaller label at once; then every
node takes the label of its label. Labels only fall and always name a node of
the same component, so at the fixed point every node carries its component's
smallest id. The rounds run on numbers given in the order of the ids, so long
ids travel only when they are numbered and named again. Long paths settle in a
logarithmic number of rounds whatever the order of their ids.

Each round is a few joins and two grouped minimums; the minimums are combined
map-side, so a node with millions of neighbours (a best-selling product, a
shared e-mail) ships one partial minimum per partition, and adaptive
skew-join splitting spreads the edge side of such a node. Every round's
labels are checkpointed to the shared checkpoint folder, cutting lineage so
a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.session import checkpoint_dir


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node, component = the smallest node id in its component.

    ``edges`` has string or binary columns ``src`` and ``dst`` (undirected, may
    repeat; NULL ends and self loops are ignored). ``nodes`` (column ``node``, may
    repeat) adds isolated nodes. Ids compare in binary order.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .select("src", "dst").checkpoint())
    ends = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("node").where(F.col("node").isNotNull()))
    # Stored in order, so that the numbers ascend as the ids do and stay the same in every round.
    names = ends.distinct().orderBy("node").checkpoint().select(
        F.col("node").alias("name"), F.monotonically_increasing_id().alias("number"))
    for end in ("src", "dst"):
        pairs = pairs.join(names.select(F.col("name").alias(end), F.col("number").alias(f"{end}_number")), end).drop(end)
    both = (pairs.select(F.inline(F.array(
        F.struct(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")),
        F.struct(F.col("dst_number").alias("src"), F.col("src_number").alias("dst"))))).distinct().checkpoint())
    labels = _smallest_reachable(both, names.select(F.col("number").alias("node"), F.col("number").alias("label")))
    return (labels.join(names.select(F.col("number").alias("label"), F.col("name").alias("component")), "label")
            .join(names.withColumnRenamed("number", "node"), "node")
            .select(F.col("name").alias("node"), "component"))


def _smallest_reachable(both: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label) with the smallest node that each one reaches; ``both`` holds each edge in both directions."""
    while True:
        # Smallest label among each node's neighbours, combined map-side.
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offered")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.col("label").alias("_before"),
                           F.least("label", F.coalesce("offered", "label")).alias("label"))
                   .checkpoint())
        if stepped.where(F.col("label") != F.col("_before")).isEmpty():
            return labels
        # Hooking: the node named by an old label learns of the smaller one.
        hooks = (stepped.where(F.col("label") != F.col("_before"))
                 .groupBy(F.col("_before").alias("node")).agg(F.min("label").alias("_hook")))
        hooked = (stepped.join(hooks, "node", "left")
                  .select("node", F.least("label", F.coalesce("_hook", "label")).alias("label")))
        # Pointer jumping: adopt the label of the node named by the label.
        labels = (hooked.join(hooked.select(F.col("node").alias("label"), F.col("label").alias("_via")),
                              "label", "left")
                  .select("node", F.least("label", F.coalesce("_via", "label")).alias("label"))
                  .checkpoint())


# Node ids are prefixed by their kind. Customers take the prefix that sorts
# first, so the smallest id of any component that holds a customer is a customer.
# Ids are binary, so that a natural key takes 32 bytes and not 64 hex digits.
CUSTOMER, PRODUCT, EMAIL, SOURCE_ID = "c", "p", "e", "s"


def _node(kind: str, value: Column) -> Column:
    return F.concat(F.lit(kind).cast("binary"), value.cast("binary"))


def _customer_components(links: DataFrame, keyed: DataFrame, id_col: str, size_col: str) -> DataFrame:
    nodes = keyed.select(_node(CUSTOMER, F.unhex("customer_nk")).alias("node"))
    comps = connected_components(links, nodes).where(F.col("node").startswith(F.lit(CUSTOMER).cast("binary")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias(size_col))
    return comps.join(sizes, "component").select(
        F.expr("lower(hex(substring(node, 2)))").alias("customer_nk"),
        F.expr("lower(hex(substring(component, 2)))").alias(id_col), size_col)


def customer_product_components(keyed: DataFrame) -> DataFrame:
    """Customers linked through the products they bought, as graph components.

    One row per customer_nk: component_id (the component's smallest
    customer_nk) and component_customers (customers in the component).
    Every staged row links its customer and product, dated or not.
    """
    links = keyed.select(_node(CUSTOMER, F.unhex("customer_nk")).alias("src"),
                         _node(PRODUCT, F.unhex("product_nk")).alias("dst"))
    return _customer_components(links, keyed, "component_id", "component_customers")


def identity_clusters(keyed: DataFrame) -> DataFrame:
    """Customer natural keys joined through a shared e-mail or source customer id, transitively.

    ``keyed`` holds customer_nk, customer_email (cleaned) and
    sale_customer_id (raw text). E-mails compare lower-cased, ids trimmed of
    spaces; NULL or empty values link nothing. One row per customer_nk:
    cluster_id (smallest customer_nk in the cluster) and cluster_size.
    """
    email = F.lower("customer_email")
    source_id = F.trim("sale_customer_id")
    customer = _node(CUSTOMER, F.unhex("customer_nk"))
    by_email = (keyed.where(email.isNotNull() & (email != ""))
                .select(customer.alias("src"), _node(EMAIL, email).alias("dst")))
    by_id = (keyed.where(source_id.isNotNull() & (source_id != ""))
             .select(customer.alias("src"), _node(SOURCE_ID, source_id).alias("dst")))
    links = by_email.unionByName(by_id)
    return _customer_components(links, keyed, "cluster_id", "cluster_size")
