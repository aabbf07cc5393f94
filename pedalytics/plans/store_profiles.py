"""Store surveys as columns, beside what the stores sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pedalytics.operators.versions import current_orders
from pedalytics.plans.common import in_store, not_excluded
from pedalytics.plans.history import CURRENT_ORDERS_CTE
from pedalytics.sources.tables import Tables, report

#: Column for each element of the survey, in output order; the ones in NUMBERS hold whole numbers.
ELEMENTS = {
    "annual_sales": "AnnualSales", "annual_revenue": "AnnualRevenue", "bank_name": "BankName", "business_type": "BusinessType", "year_opened": "YearOpened",
    "specialty": "Specialty", "square_feet": "SquareFeet", "brands": "Brands", "internet": "Internet", "number_employees": "NumberEmployees",
}
NUMBERS = {"annual_sales", "annual_revenue", "year_opened", "square_feet", "number_employees"}

_READ = ", ".join(
    f"TRY_CAST(nullif(regexp_extract(s.demographics, '<{element}>([^<]*)</{element}>', 1), '') AS {'BIGINT' if column in NUMBERS else 'VARCHAR'}) AS {column}"
    for column, element in ELEMENTS.items()
)
# Reads surveys by pattern, so it only serves for those without escapes, comments or repeated elements.
STORE_PERFORMANCE_PROFILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (SELECT k.store_id, sum(c.total_due) AS sales FROM cur c JOIN sales_customer k USING (customer_id)
      WHERE NOT c.online_order_flag AND c.status NOT IN (4, 6) GROUP BY 1),
r AS (SELECT s.business_entity_id AS store_id, s.name AS store_name, s.demographics IS NOT NULL AS survey_read, {_READ}, CAST(coalesce(a.sales, 0) AS DECIMAL(29,4)) AS sales
      FROM retail_store s LEFT JOIN a ON a.store_id = s.business_entity_id)
SELECT *, CAST(sales AS DOUBLE) / nullif(square_feet, 0) AS sales_per_square_foot, CAST(sales AS DOUBLE) / nullif(number_employees, 0) AS sales_per_employee FROM r
"""


def read_surveys(stores: DataFrame) -> DataFrame:
    """Add ``survey_read`` and one column per survey element.

    The text is parsed inside an element of its own, so that anything beside
    a single ``StoreSurvey`` shows up next to it and the survey counts as
    unreadable, as does a text that is no XML. The first element of a name
    counts.
    """
    text = F.concat(F.lit("<survey>"), F.regexp_replace("demographics", r"^<\?xml\s[^?]*\?>", ""), F.lit("</survey>"))
    fields = ", ".join(f"{element} array<string>" for element in ELEMENTS.values())
    schema = f"StoreSurvey array<struct<{fields}>>, _VALUE string, others array<string>, broken string"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "wildcardColName": "others"}
    parsed = stores.withColumn("parsed", F.from_xml(text, schema, options))
    alone = F.col("parsed.broken").isNull() & F.col("parsed._VALUE").isNull() & F.col("parsed.others").isNull()
    read = parsed.withColumn("survey_read", F.coalesce(alone & (F.size("parsed.StoreSurvey") == 1), F.lit(False)))
    survey = F.when(F.col("survey_read"), F.get("parsed.StoreSurvey", F.lit(0)))
    columns = {}
    for column, element in ELEMENTS.items():
        value = F.nullif(F.trim(F.get(survey[element], F.lit(0))), F.lit(""))
        columns[column] = F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint")) if column in NUMBERS else value
    return read.withColumns(columns).drop("parsed")


@report
def store_performance_profile(tables: Tables) -> DataFrame:
    """Every store with its survey and its in-store sales, also per square foot and employee.

    Orders are summed per customer before they reach a store.
    """
    orders = current_orders(tables).filter(in_store() & not_excluded(keep_null=False))
    sums = orders.groupBy("customer_id").agg(F.sum("total_due").alias("sales"))
    customers = tables["sales_customer"].select("customer_id", "store_id").filter("store_id is not null")
    sales = sums.join(customers, "customer_id").groupBy("store_id").agg(F.sum("sales").alias("sales"))
    stores = read_surveys(tables["retail_store"].select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store_name"), "demographics"))
    amount = F.coalesce("sales", F.lit(0)).cast("decimal(29,4)")
    per = lambda c: F.when(F.col(c) != 0, F.col("sales").cast("double") / F.col(c))
    return stores.join(sales, "store_id", "left").withColumn("sales", amount).select(
        "store_id", "store_name", "survey_read", *ELEMENTS, "sales",
        per("square_feet").alias("sales_per_square_foot"), per("number_employees").alias("sales_per_employee"),
    )
