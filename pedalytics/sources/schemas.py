"""Declared schemas of the raw sales and manufacturing extracts.

Reading with a declared schema (instead of inferring one from the files)
keeps every job's column types stable when an extract is rewritten, lets
Spark skip footer-based schema merging, and makes type drift fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
STR = T.StringType()
BOOL = T.BooleanType()
DBL = T.DoubleType()
MONEY = T.DecimalType(19, 4)
LINE_TOTAL = T.DecimalType(38, 6)
ID_LIST = T.ArrayType(T.LongType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADER = _schema(
    ("sales_order_id", ID), ("revision_number", INT), ("order_date", TS),
    ("due_date", TS), ("ship_date", TS), ("status", INT),
    ("online_order_flag", BOOL), ("sales_order_number", STR),
    ("purchase_order_number", STR), ("account_number", STR),
    ("customer_id", ID), ("sales_person_id", ID), ("territory_id", ID),
    ("country_region_code", STR), ("territory_group", STR),
    ("ship_method", STR), ("ship_to_latitude", DBL), ("ship_to_longitude", DBL),
    ("sub_total", MONEY), ("tax_amt", MONEY), ("freight", MONEY),
    ("total_due", MONEY), ("comment", STR), ("modified_date", TS),
)

ORDER_DETAIL = _schema(
    ("sales_order_detail_id", ID), ("sales_order_id", ID),
    ("carrier_tracking_number", STR), ("order_qty", INT), ("product_id", ID),
    ("special_offer_id", ID), ("unit_price", MONEY),
    ("unit_price_discount", MONEY), ("line_total", LINE_TOTAL),
    ("modified_date", TS),
)

SALES_CUSTOMER = _schema(
    ("customer_id", ID), ("person_id", ID), ("store_id", ID),
    ("territory_id", ID), ("account_number", STR), ("modified_date", TS),
)

PERSON = _schema(
    ("business_entity_id", ID), ("person_type", STR), ("name_style", BOOL),
    ("title", STR), ("first_name", STR), ("middle_name", STR),
    ("last_name", STR), ("suffix", STR), ("email_promotion", INT),
    ("modified_date", TS),
)

RETAIL_STORE = _schema(
    ("business_entity_id", ID), ("name", STR), ("sales_person_id", ID),
    ("demographics", STR), ("modified_date", TS),
)

PRODUCT = _schema(
    ("product_id", ID), ("name", STR), ("product_number", STR),
    ("make_flag", BOOL), ("finished_goods_flag", BOOL), ("color", STR),
    ("safety_stock_level", INT), ("reorder_point", INT),
    ("standard_cost", MONEY), ("list_price", MONEY), ("size", STR),
    ("weight", T.DecimalType(8, 2)), ("days_to_manufacture", INT),
    ("product_line", STR), ("product_subcategory_id", ID),
    ("subcategory_name", STR), ("product_category_id", ID),
    ("category_name", STR), ("product_model_id", ID),
    ("sell_start_date", TS), ("sell_end_date", TS),
    ("discontinued_date", TS), ("modified_date", TS),
)

MODEL_DESCRIPTION = _schema(
    ("product_model_id", ID), ("product_description_id", ID),
    ("culture_id", STR), ("culture_name", STR), ("model_name", STR),
    ("description", STR), ("modified_date", TS),
)

PRODUCT_INVENTORY = _schema(
    ("product_id", ID), ("location_id", ID), ("location_name", STR),
    ("shelf", STR), ("bin", INT), ("quantity", INT), ("modified_date", TS),
)

SPECIAL_OFFER = _schema(
    ("special_offer_id", ID), ("description", STR),
    ("discount_pct", T.DecimalType(10, 4)), ("type", STR), ("category", STR),
    ("start_date", TS), ("end_date", TS), ("min_qty", INT), ("max_qty", INT),
    ("product_ids", ID_LIST), ("modified_date", TS),
)

WORK_ORDER = _schema(
    ("work_order_id", ID), ("product_id", ID), ("order_qty", INT),
    ("stocked_qty", INT), ("scrapped_qty", INT), ("start_date", TS),
    ("end_date", TS), ("due_date", TS), ("scrap_reason_id", ID),
    ("scrap_reason", STR), ("modified_date", TS),
)

WORK_ORDER_ROUTING = _schema(
    ("work_order_id", ID), ("product_id", ID), ("operation_sequence", INT),
    ("location_id", ID), ("scheduled_start_date", TS),
    ("scheduled_end_date", TS), ("actual_start_date", TS),
    ("actual_end_date", TS), ("actual_resource_hrs", T.DecimalType(9, 4)),
    ("planned_cost", MONEY), ("actual_cost", MONEY), ("modified_date", TS),
)

DOCUMENT = _schema(
    ("document_node", STR), ("document_level", INT), ("title", STR),
    ("owner", ID), ("folder_flag", BOOL), ("file_name", STR),
    ("file_extension", STR), ("revision", STR), ("change_number", INT),
    ("status", INT), ("document_summary", STR), ("product_ids", ID_LIST),
    ("modified_date", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "sales_customer": SALES_CUSTOMER,
    "person": PERSON,
    "retail_store": RETAIL_STORE,
    "product": PRODUCT,
    "model_description": MODEL_DESCRIPTION,
    "product_inventory": PRODUCT_INVENTORY,
    "special_offer": SPECIAL_OFFER,
    "work_order": WORK_ORDER,
    "work_order_routing": WORK_ORDER_ROUTING,
    "document": DOCUMENT,
}
