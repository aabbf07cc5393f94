"""Data quality: validated order lines, work orders and routing steps,
header/line reconciliation and duplicate-person candidates.

Validation evaluates every rule as an optional reason in an array, so a
row is read once and one pass yields both the clean table (no reason) and
the quarantine (one row per reason).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import current_orders, distinct_copies, order_lines
from pedalytics.plans.history import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from pedalytics.sources.schemas import ORDER_DETAIL, WORK_ORDER_ROUTING
from pedalytics.sources.tables import Tables, report

LINE_COLUMNS = ORDER_DETAIL.fieldNames()

# Expected line total, computed with widths chosen so the product keeps all
# 8 decimals (no intermediate rounding) before rounding half away from zero to 6.
_EXPECTED_LINE_TOTAL_SQL = (
    "round(CAST(unit_price AS DECIMAL(17,4)) * (1 - CAST(unit_price_discount AS DECIMAL(8,4)))"
    " * CAST(order_qty AS DECIMAL(10,0)), 6)"
)


def expected_line_total() -> Column:
    """Unit price less discount, times quantity, to 6 decimals.

    Price times discount keeps all 8 decimals. The product with the quantity
    has so many digits that Spark gives it 6, rounded half away from zero.
    """
    share = (1 - F.col("unit_price_discount")).try_cast("decimal(18,4)")
    discounted = F.try_multiply(F.col("unit_price").cast("decimal(19,4)"), share)
    return F.try_multiply(discounted, F.col("order_qty").cast("decimal(10,0)"))


def _line_checks(tables: Tables) -> DataFrame:
    """Distinct lines with the array of rules each breaks, in rule order."""
    lines = distinct_copies(tables["order_detail"], LINE_COLUMNS)
    orders = tables["order_header"].select("sales_order_id").distinct().withColumn("_order_found", F.lit(True))
    products = tables["product"].select("product_id").withColumn("_product_found", F.lit(True))
    joined = lines.join(orders, "sales_order_id", "left").join(products, "product_id", "left")
    total_ok = F.coalesce(F.col("line_total") == expected_line_total(), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(F.col("_order_found").isNull(), F.lit("missing_order")),
        F.when(F.col("_product_found").isNull(), F.lit("unknown_product")),
        F.when(~F.coalesce(F.col("order_qty") > 0, F.lit(False)), F.lit("bad_quantity")),
        F.when(~total_ok, F.lit("bad_line_total")),
    ))
    return joined.select(*LINE_COLUMNS, reasons.alias("reasons"))


CLEAN_ORDER_LINES_SQL = f"""
WITH {DISTINCT_LINES_CTE}
SELECT l.* FROM lines l
WHERE l.sales_order_id IN (SELECT sales_order_id FROM order_header)
  AND l.product_id IN (SELECT product_id FROM product)
  AND l.order_qty > 0
  AND l.line_total = {_EXPECTED_LINE_TOTAL_SQL}
"""


@report
def clean_order_lines(tables: Tables) -> DataFrame:
    """Distinct order lines that pass every validation rule, columns unchanged."""
    return _line_checks(tables).filter(F.size("reasons") == 0).select(*LINE_COLUMNS)


QUARANTINE_ORDER_LINES_SQL = f"""
WITH {DISTINCT_LINES_CTE},
c AS (SELECT l.sales_order_detail_id, l.sales_order_id,
             l.sales_order_id IS NULL OR l.sales_order_id NOT IN (SELECT sales_order_id FROM order_header) AS missing_order,
             l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM product) AS unknown_product,
             coalesce(NOT (l.order_qty > 0), true) AS bad_quantity,
             coalesce(l.line_total <> {_EXPECTED_LINE_TOTAL_SQL}, true) AS bad_line_total
      FROM lines l)
SELECT sales_order_detail_id, sales_order_id, 'missing_order' AS reason FROM c WHERE missing_order
UNION ALL SELECT sales_order_detail_id, sales_order_id, 'unknown_product' FROM c WHERE unknown_product
UNION ALL SELECT sales_order_detail_id, sales_order_id, 'bad_quantity' FROM c WHERE bad_quantity
UNION ALL SELECT sales_order_detail_id, sales_order_id, 'bad_line_total' FROM c WHERE bad_line_total
"""


@report
def quarantine_order_lines(tables: Tables) -> DataFrame:
    """Rejected order lines, one row per broken rule."""
    checked = _line_checks(tables).filter(F.size("reasons") > 0)
    return checked.select("sales_order_detail_id", "sales_order_id", F.explode("reasons").alias("reason"))


@report
def write_order_line_validation(
    tables: Tables, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Validate lines once, then write the clean table and the quarantine table.

    The checked lines are staged first (a new folder under the shared
    checkpoint folder), so both outputs come from one evaluation of the
    rules and the source is read once.
    """
    staged = checkpointed(_line_checks(tables), "order_line_validation")
    staged.filter(F.size("reasons") == 0).select(*LINE_COLUMNS).write.mode(mode).parquet(clean_path)
    staged.filter(F.size("reasons") > 0).select(
        "sales_order_detail_id", "sales_order_id", F.explode("reasons").alias("reason")
    ).write.mode(mode).parquet(quarantine_path)
    return tables.spark.read.parquet(clean_path), tables.spark.read.parquet(quarantine_path)


VALIDATED_WORK_ORDERS_SQL = """
WITH w AS (SELECT w.*, p.product_id IS NOT NULL AND coalesce(p.make_flag, false) AS product_ok
           FROM work_order w LEFT JOIN product p ON p.product_id = w.product_id)
SELECT work_order_id, len(problems) = 0 AS is_valid, problems FROM (
  SELECT work_order_id, list_filter([
    CASE WHEN NOT product_ok THEN 'unknown_product' END,
    CASE WHEN coalesce(scrapped_qty < 0 OR scrapped_qty > order_qty, true) THEN 'bad_scrap' END,
    CASE WHEN coalesce(scrapped_qty > 0, true) AND scrap_reason_id IS NULL THEN 'missing_reason' END,
    CASE WHEN coalesce(scrapped_qty = 0, true) AND scrap_reason_id IS NOT NULL THEN 'stray_reason' END,
    CASE WHEN end_date IS NOT NULL AND coalesce(end_date < start_date, true) THEN 'bad_dates' END,
    CASE WHEN end_date IS NOT NULL AND coalesce(stocked_qty + scrapped_qty <> order_qty, true) THEN 'bad_stock' END
  ], lambda x: x IS NOT NULL) AS problems FROM w)
"""


def _work_order_checks(tables: Tables) -> DataFrame:
    orders = tables["work_order"]
    makers = tables["product"].select("product_id", F.coalesce("make_flag", F.lit(False)).alias("_made"))
    w = orders.join(makers, "product_id", "left")

    def fails(cond: Column) -> Column:
        # A NULL in a compared column fails the rule.
        return F.coalesce(cond, F.lit(True))

    scrapped, ordered = F.col("scrapped_qty"), F.col("order_qty")
    closed = F.col("end_date").isNotNull()
    problems = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("_made"), F.lit(False)), F.lit("unknown_product")),
        F.when(fails((scrapped < 0) | (scrapped > ordered)), F.lit("bad_scrap")),
        F.when(fails(scrapped > 0) & F.col("scrap_reason_id").isNull(), F.lit("missing_reason")),
        F.when(fails(scrapped == 0) & F.col("scrap_reason_id").isNotNull(), F.lit("stray_reason")),
        F.when(closed & fails(F.col("end_date") < F.col("start_date")), F.lit("bad_dates")),
        F.when(closed & fails(F.col("stocked_qty") + scrapped != ordered), F.lit("bad_stock")),
    ))
    return w.withColumn("problems", problems)


@report
def validated_work_orders(tables: Tables) -> DataFrame:
    """Every work order with the manufacturing rules it breaks (in rule order)."""
    checked = _work_order_checks(tables)
    return checked.select("work_order_id", (F.size("problems") == 0).alias("is_valid"), "problems")


@report
def write_work_order_validation(
    tables: Tables, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write valid work orders (all columns) and invalid ones with their problems."""
    from pedalytics.sources.schemas import WORK_ORDER

    staged = checkpointed(_work_order_checks(tables).select(*WORK_ORDER.fieldNames(), "problems"), "work_order_validation")
    staged.filter(F.size("problems") == 0).drop("problems").write.mode(mode).parquet(clean_path)
    staged.filter(F.size("problems") > 0).write.mode(mode).parquet(quarantine_path)
    return tables.spark.read.parquet(clean_path), tables.spark.read.parquet(quarantine_path)


CLEAN_ROUTING_STEPS_SQL = """
SELECT DISTINCT r.* FROM work_order_routing r WHERE r.work_order_id IN (SELECT work_order_id FROM work_order)
"""


@report
def clean_routing_steps(tables: Tables) -> DataFrame:
    """Distinct routing steps whose work order exists, columns unchanged."""
    steps = distinct_copies(tables["work_order_routing"], WORK_ORDER_ROUTING.fieldNames())
    return steps.join(tables["work_order"].select("work_order_id"), "work_order_id", "left_semi")


@report
def write_clean_routing_steps(tables: Tables, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the clean routing table to ``path`` and return it (``mode`` as in ``DataFrameWriter.mode``)."""
    clean_routing_steps(tables).write.mode(mode).parquet(path)
    return tables.spark.read.parquet(path)


ORDER_LINE_RECONCILIATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
s AS (SELECT sales_order_id, sum(line_total) AS total, count(*) AS n FROM lines GROUP BY 1),
r AS (SELECT c.sales_order_id, c.sub_total, CAST(round(coalesce(s.total, 0), 4) AS DECIMAL(38,4)) AS line_sum,
             coalesce(s.n, 0) AS line_count
      FROM cur c LEFT JOIN s ON s.sales_order_id = c.sales_order_id)
SELECT sales_order_id, sub_total, line_sum, line_count, CAST(sub_total - line_sum AS DECIMAL(38,4)) AS difference
FROM r WHERE sub_total IS NULL OR sub_total <> line_sum
"""


@report
def order_line_reconciliation(tables: Tables) -> DataFrame:
    """Current orders whose subtotal is missing or differs from the sum of their line totals."""
    lines = order_lines(tables, "sales_order_id", "line_total")
    sums = lines.groupBy("sales_order_id").agg(F.sum("line_total").alias("total"), F.count(F.lit(1)).alias("n"))
    orders = current_orders(tables).select("sales_order_id", "sub_total")
    r = orders.join(sums, "sales_order_id", "left").select(
        "sales_order_id", "sub_total",
        F.round(F.coalesce("total", F.lit(0)), 4).cast("decimal(38,4)").alias("line_sum"),
        F.coalesce("n", F.lit(0)).alias("line_count"),
    )
    return r.filter(F.col("sub_total").isNull() | (F.col("sub_total") != F.col("line_sum"))).withColumn(
        "difference", (F.col("sub_total") - F.col("line_sum")).cast("decimal(38,4)")
    )


ORDERS_WITHOUT_LINES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT sales_order_id, order_date, customer_id, status, sub_total FROM cur
WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_detail WHERE sales_order_id IS NOT NULL)
"""


@report
def orders_without_lines(tables: Tables) -> DataFrame:
    """Current orders that no order line refers to."""
    lines = tables["order_detail"].select("sales_order_id").distinct()
    return current_orders(tables).select("sales_order_id", "order_date", "customer_id", "status", "sub_total").join(
        lines, "sales_order_id", "left_anti"
    )


def normalize_name(value: str | None) -> str | None:
    """NFC, outer white space removed, inner white space runs to one space, case-folded."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value).strip()
    return " ".join(text.split()).casefold()


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_name` (Spark has no Unicode normalization built in)."""
    return names.map(normalize_name, na_action="ignore")


# Spark copies a deterministic function into the filter on its result, and would run it twice.
normalized_name = normalized_name.asNondeterministic()


@report
def potential_duplicate_persons(tables: Tables) -> DataFrame:
    """Groups of person records whose normalized first and last names match.

    Only the names go through Python (Arrow batches); grouping runs in
    Spark. The id list of a group is the requested output, built by an
    aggregate with partial collection on the map side.
    """
    people = tables["person"].select(
        "business_entity_id",
        normalized_name("last_name").alias("norm_last"),
        normalized_name("first_name").alias("norm_first"),
    ).filter((F.col("norm_last") != "") & (F.col("norm_first") != ""))
    groups = people.groupBy("norm_last", "norm_first").agg(
        F.array_sort(F.collect_set("business_entity_id")).alias("ids")
    )
    return groups.select("norm_last", "norm_first", F.size("ids").cast("bigint").alias("persons"), "ids").filter(
        F.col("persons") >= 2
    )
