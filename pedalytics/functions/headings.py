"""Display headings of the original reports.

Reports return snake_case columns. Teams used to the original reports can
rename a result to the headings those reports printed, in output order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Headings of the original reports, by report, in output column order.
# "{year}" is filled in from the report's year parameter.
REPORT_HEADINGS: dict[str, tuple[str, ...]] = {
    "top_stocked_products": (
        "Product name", "Product model name", "Product description in French",
        "Number of warehouse locations where the product is stored",
        "Total quantity of this product ordered by customers",
    ),
    "store_sales_for_year": ("StoreID of the store", "Store name", "Sales in {year}"),
    "scrap_losses": (
        "Product name", "Scrap reason", "Quantity of scrapped products", "Monetary loss", "Potential lost profit",
    ),
    "work_order_costs": (
        "Work order identifier", "Associated product names", "Quantity of product to manufacture",
        "Total manufacturing hours required", "Number of manufacturing steps",
        "Estimated total manufacturing cost", "Actual total manufacturing cost",
        "Difference between estimated and actual manufacturing cost",
    ),
    "north_america_category_sales": ("Total sales", "Country", "Category", "Subcategory"),
    "discount_sales": (
        "Discount type", "Discount description", "Group to whom the discount is applied",
        "Quantity of discounted products sold", "Amount of discounted products sold",
    ),
    "largest_quarter_sale": (
        "Order Number", "Total Due", "Order Date", "Salesperson ID", "Salesperson Full Name", "Product Quantity",
    ),
    "stores_above_baseline": ("Store ID", "Store Name"),
    "documented_products_by_owner_name": ("Employee Name", "Number of Products"),
    "web_customer_segments": ("Customer ID", "Full Name", "TotalSumPerWebCustomer", "Customer Importance"),
}

# The corrected variants print the same headings as their originals.
for _name in list(REPORT_HEADINGS):
    REPORT_HEADINGS.setdefault(f"{_name}_corrected", REPORT_HEADINGS[_name])
REPORT_HEADINGS["vip_web_customers"] = REPORT_HEADINGS["web_customer_segments"]
REPORT_HEADINGS["documented_products_by_employee"] = ("Employee ID",) + REPORT_HEADINGS["documented_products_by_owner_name"]


def with_headings(df: DataFrame, report: str, **params) -> DataFrame:
    """Rename ``df``'s columns to the original headings of ``report``.

    ``params`` fill placeholders, e.g. ``with_headings(df, "store_sales_for_year", year=2012)``.
    """
    year = params.get("year")
    headings = [h.format(year=year) if "{year}" in h else h for h in REPORT_HEADINGS[report]]
    if len(headings) != len(df.columns):
        raise ValueError(f"{report} has {len(df.columns)} columns, headings list {len(headings)}")
    return df.toDF(*headings)
