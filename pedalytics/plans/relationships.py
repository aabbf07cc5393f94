"""Checks of the relationships between the extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from pedalytics.sources.tables import Tables, report

#: Child table, the columns that identify its rows (copies agree in them), and its references by column.
REFERENCES = {
    "order_header": (("sales_order_id", "revision_number"), {"customer_id": "sales_customer", "sales_person_id": "person"}),
    "order_detail": (("sales_order_detail_id",), {"sales_order_id": "order_header", "product_id": "product", "special_offer_id": "special_offer"}),
    "sales_customer": (("customer_id",), {"person_id": "person", "store_id": "retail_store"}),
    "retail_store": (("business_entity_id",), {"sales_person_id": "person"}),
    "product": (("product_id",), {"product_model_id": "model_description"}),
    "product_inventory": (("product_id", "location_id"), {"product_id": "product"}),
    "work_order": (("work_order_id",), {"product_id": "product"}),
    "work_order_routing": (("work_order_id", "operation_sequence"), {"work_order_id": "work_order", "product_id": "product"}),
    "special_offer": (("special_offer_id",), {"product_ids": "product"}),
    "document": (("document_node",), {"product_ids": "product", "owner": "person"}),
}

#: Every reference as child table, column and parent table.
LISTED = [(child, column, parent) for child, (_, columns) in REFERENCES.items() for column, parent in columns.items()]


def _audit_sql() -> str:
    parts = []
    for child, (_, columns) in REFERENCES.items():
        for column, parent in columns.items():
            value = f"unnest({column})" if column == "product_ids" else column
            key = {"sales_customer": "customer_id", "order_header": "sales_order_id", "product": "product_id", "special_offer": "special_offer_id", "model_description": "product_model_id", "work_order": "work_order_id"}.get(parent, "business_entity_id")
            parts.append(
                f"SELECT '{child}', '{column}', '{parent}', count(*), count(*) FILTER (v IS NULL), count(*) FILTER (lost), count(DISTINCT v) FILTER (lost) FROM ("
                f"SELECT v, v IS NOT NULL AND v NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) AS lost FROM (SELECT {value} AS v FROM (SELECT DISTINCT * FROM {child})))"
            )
    return "\nUNION ALL ".join(parts)


RELATIONSHIP_AUDIT_SQL = _audit_sql()


def _referring(tables: Tables, child: str) -> DataFrame:
    """Every value in the referring columns of a table, with the number of its reference; copies of rows count once."""
    keys, columns = REFERENCES[child]
    rows = tables[child].select(*dict.fromkeys([*keys, *columns])).distinct()
    lists = [c if c == "product_ids" else F.array(c).alias(c) for c in columns]
    one = [F.struct(F.lit(LISTED.index((child, c, parent))).alias("reference"), F.col(c).alias("ids")) for c, parent in columns.items()]
    each = rows.select(*lists).select(F.inline(F.array(*one)))
    return each.select("reference", F.explode("ids").alias("id"), F.lit(False).alias("is_parent"))


def _parents(tables: Tables, parent: str) -> DataFrame:
    """The keys of a parent table, once for each reference to it."""
    references = F.array(*(F.lit(i) for i, (_, _, to) in enumerate(LISTED) if to == parent))
    return tables[parent].select(F.explode(references).alias("reference"), F.col(tables[parent].columns[0]).alias("id"), F.lit(True).alias("is_parent"))


@report
def relationship_audit(tables: Tables) -> DataFrame:
    """For every reference between tables: rows checked, rows without a value, and rows whose value has no parent.

    Referring values and parent keys are grouped together rather than joined,
    so each is shuffled once, and a value that very many rows share is
    counted before that.
    """
    both = [_referring(tables, child) for child in REFERENCES] + [_parents(tables, parent) for parent in sorted({to for _, _, to in LISTED})]
    values = reduce(DataFrame.unionByName, both).groupBy("reference", "id").agg(F.count_if(~F.col("is_parent")).alias("rows"), F.bool_or("is_parent").alias("found"))
    lost = F.col("id").isNotNull() & ~F.col("found")
    counts = values.groupBy("reference").agg(
        F.sum("rows").alias("checked"), F.sum(F.when(F.col("id").isNull(), F.col("rows"))).alias("null_keys"),
        F.sum(F.when(lost, F.col("rows"))).alias("orphans"), F.count_if(lost).alias("orphan_keys"),
    )
    listed = tables.spark.createDataFrame([(i, *one) for i, one in enumerate(LISTED)], "reference int, child_table string, child_column string, parent_table string")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("checked", "null_keys", "orphans", "orphan_keys")]
    return listed.join(counts, "reference", "left").select("child_table", "child_column", "parent_table", *zero)
