"""Product documentation: bridge, owners and the document folder tree.

Documents are addressed by path-like nodes (``'/3/1/'``); a node's parent
is its path minus the last step and ``'/'`` is the root. Tree questions
are answered by expanding each node into its ancestor paths (bounded by
its depth) and joining those paths back to the document rows, instead of
walking parent links one level per iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pedalytics.operators.bridge import explode_ids
from pedalytics.sources.tables import Tables, report

ROOT = "/"

DOCUMENT_PRODUCT_BRIDGE_SQL = """
SELECT DISTINCT document_node, unnest(product_ids) AS product_id, owner FROM document
"""


@report
def document_product_bridge(tables: Tables) -> DataFrame:
    """One row per distinct (document, covered product) with the document owner."""
    bridge = explode_ids(tables["document"], "product_ids", "product_id", "document_node", "owner")
    return bridge.select("document_node", "product_id", "owner")


@report
def write_document_product_bridge(tables: Tables, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the bridge table to ``path`` and return it (``mode`` as in ``DataFrameWriter.mode``)."""
    document_product_bridge(tables).write.mode(mode).parquet(path)
    return tables.spark.read.parquet(path)


def _owned_products(tables: Tables) -> DataFrame:
    people = tables["person"].select(F.col("business_entity_id").alias("owner"), "last_name")
    bridge = document_product_bridge(tables).select("owner", "product_id").distinct()
    return bridge.join(people, "owner")


DOCUMENTED_PRODUCTS_BY_OWNER_NAME_SQL = """
SELECT p.last_name AS employee_name, count(DISTINCT b.product_id) AS product_count
FROM person p JOIN (SELECT owner, unnest(product_ids) AS product_id FROM document) b ON b.owner = p.business_entity_id
GROUP BY p.last_name
"""


@report
def documented_products_by_owner_name(tables: Tables) -> DataFrame:
    """Distinct documented products per owner last name (owners sharing a name merge)."""
    owned = _owned_products(tables).select(F.col("last_name").alias("employee_name"), "product_id").distinct()
    return owned.groupBy("employee_name").agg(F.count(F.lit(1)).alias("product_count"))


DOCUMENTED_PRODUCTS_BY_EMPLOYEE_SQL = """
SELECT p.business_entity_id AS employee_id, p.last_name AS employee_name, count(DISTINCT b.product_id) AS product_count
FROM person p JOIN (SELECT owner, unnest(product_ids) AS product_id FROM document) b ON b.owner = p.business_entity_id
GROUP BY 1, 2
"""


@report
def documented_products_by_employee(tables: Tables) -> DataFrame:
    """Distinct documented products per owning employee, one row per employee."""
    owned = _owned_products(tables)
    return owned.groupBy(F.col("owner").alias("employee_id"), F.col("last_name").alias("employee_name")).agg(
        F.count(F.lit(1)).alias("product_count")
    )


def _steps(node: Column) -> Column:
    """Path steps of a node: ``'/3/1/'`` -> ``['3', '1']``; the root has none."""
    inner = F.regexp_replace(node, r"^/|/$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "/"))


def _prefix(steps: Column, n: Column) -> Column:
    """Ancestor path made of the first ``n`` steps (``n = 0`` is the root)."""
    return F.when(n == 0, F.lit(ROOT)).otherwise(
        F.concat(F.lit(ROOT), F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))
    )


def _with_ancestor_paths(df: DataFrame, include_self: bool) -> DataFrame:
    """One row per (node, ancestor level) with the ancestor's path; bounded by depth."""
    steps = _steps(F.col("document_node"))
    depth = F.size(steps)
    upper = depth if include_self else depth - 1
    levels = F.when(upper >= 0, F.sequence(F.lit(0), upper)).otherwise(F.array().cast("array<int>"))
    expanded = df.withColumn("_steps", steps).withColumn("depth", depth).withColumn("level", F.explode(levels))
    return expanded.withColumn("ancestor", _prefix(F.col("_steps"), F.col("level"))).drop("_steps")



DOCUMENT_ANCESTRY_SQL = """
WITH n AS (SELECT DISTINCT document_node FROM document),
s AS (SELECT document_node,
             CASE WHEN trim(document_node, '/') = '' THEN []::VARCHAR[] ELSE string_split(trim(document_node, '/'), '/') END AS steps
      FROM n),
p AS (SELECT s.document_node, len(s.steps) AS depth, lv AS level,
             CASE WHEN lv = 0 THEN '/' ELSE '/' || array_to_string(s.steps[1:lv], '/') || '/' END AS anc
      FROM s, unnest(range(0, len(s.steps))) AS r(lv)),
e AS (SELECT p.*, a.document_node IS NOT NULL AS ex FROM p LEFT JOIN n a ON a.document_node = p.anc),
m AS (SELECT document_node, depth, max(CASE WHEN NOT ex THEN level END) AS miss FROM e GROUP BY 1, 2),
j AS (SELECT e.document_node, m.depth, m.miss,
             list(e.anc ORDER BY e.level) FILTER (WHERE e.ex AND e.level > coalesce(m.miss, -1)) AS chain,
             max(CASE WHEN e.level = m.depth - 1 AND e.ex THEN e.anc END) AS parent_node
      FROM e JOIN m USING (document_node) GROUP BY 1, 2, 3)
SELECT document_node, parent_node, coalesce(chain, []::VARCHAR[]) AS ancestors, CAST(depth AS INTEGER) AS depth,
       miss IS NULL AS root_reached
FROM j
UNION ALL
SELECT s.document_node, NULL, []::VARCHAR[], CAST(len(s.steps) AS INTEGER), true
FROM s WHERE len(s.steps) = 0
"""


@report
def document_ancestry(tables: Tables) -> DataFrame:
    """Each document's parent, existing ancestor chain (root first), depth and whether it reaches the root.

    The chain climbs from the parent and stops at the first ancestor path
    that is not a document row; ``root_reached`` tells whether it got to
    ``'/'``. The root itself has depth 0, an empty chain and counts as
    having reached the root.
    """
    nodes = tables["document"].select("document_node").distinct()
    existing = nodes.select(F.col("document_node").alias("ancestor"), F.lit(True).alias("exists"))
    expanded = _with_ancestor_paths(nodes, include_self=False).join(existing, "ancestor", "left")
    per_node = expanded.groupBy("document_node", "depth").agg(
        F.max(F.when(F.col("exists").isNull(), F.col("level"))).alias("missing_level"),
        F.collect_list(F.when(F.col("exists"), F.struct("level", "ancestor"))).alias("found"),
        F.max(F.when(F.col("level") == F.col("depth") - 1, F.col("exists"))).alias("parent_exists"),
        F.max(F.when(F.col("level") == F.col("depth") - 1, F.col("ancestor"))).alias("parent_path"),
    )
    chain = F.transform(
        F.array_sort(
            F.filter("found", lambda s: F.coalesce(s["level"] > F.col("missing_level"), F.lit(True)))
        ),
        lambda s: s["ancestor"],
    )
    result = per_node.select(
        "document_node",
        F.when(F.col("parent_exists"), F.col("parent_path")).alias("parent_node"),
        chain.alias("ancestors"),
        F.col("depth").cast("int").alias("depth"),
        F.col("missing_level").isNull().alias("root_reached"),
    )
    roots = nodes.join(per_node.select("document_node"), "document_node", "left_anti").select(
        "document_node",
        F.lit(None).cast("string").alias("parent_node"),
        F.array().cast("array<string>").alias("ancestors"),
        F.size(_steps(F.col("document_node"))).cast("int").alias("depth"),
        F.lit(True).alias("root_reached"),
    )
    return result.unionByName(roots)


DOCUMENT_SUBTREE_PRODUCTS_SQL = """
WITH f AS (SELECT document_node, owner FROM document WHERE folder_flag),
sub AS (SELECT f.document_node AS folder, f.owner, d.document_node, d.folder_flag, d.status, d.product_ids
        FROM f JOIN document d ON starts_with(d.document_node, f.document_node)),
docs AS (SELECT folder, owner, count(*) FILTER (WHERE NOT folder_flag) AS documents,
                count(*) FILTER (WHERE NOT folder_flag AND status = 2) AS approved_documents
         FROM sub GROUP BY 1, 2),
prods AS (SELECT folder, count(DISTINCT p) AS products FROM (SELECT folder, unnest(product_ids) AS p FROM sub) GROUP BY 1)
SELECT docs.folder AS document_node, docs.owner, docs.documents, coalesce(prods.products, 0) AS products,
       docs.approved_documents
FROM docs LEFT JOIN prods ON prods.folder = docs.folder
"""


@report
def document_subtree_products(tables: Tables) -> DataFrame:
    """Per folder: documents, approved documents and distinct products anywhere in its subtree.

    Each document is expanded into its ancestor paths (itself included),
    which are exactly the folders whose subtree contains it, so the join to
    folders is an equi-join on the path rather than a prefix match of
    every folder against every document.
    """
    docs = tables["document"].select("document_node", "folder_flag", "status", "product_ids")
    folders = tables["document"].filter(F.col("folder_flag")).select(
        F.col("document_node").alias("folder"), "owner"
    )
    placed = _with_ancestor_paths(docs, include_self=True).select(
        F.col("ancestor").alias("folder"), "document_node", "folder_flag", "status", "product_ids"
    )
    counts = placed.groupBy("folder").agg(
        F.count(F.when(~F.col("folder_flag"), 1)).alias("documents"),
        F.count(F.when(~F.col("folder_flag") & (F.col("status") == 2), 1)).alias("approved_documents"),
    )
    products = (
        placed.select("folder", F.explode("product_ids").alias("product_id"))
        .distinct()
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    return folders.join(counts, "folder", "left").join(products, "folder", "left").select(
        F.col("folder").alias("document_node"), "owner",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("approved_documents", F.lit(0)).cast("bigint").alias("approved_documents"),
    )
