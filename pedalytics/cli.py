"""Run one report from the command line and write its result as Parquet.

    python -m pedalytics store_sales_for_year --data /data/extracts \\
        --out /data/reports/store_sales_2012 --param year=2012

    # on a cluster, with the package shipped as a zip:
    spark-submit --py-files pedalytics.zip pedalytics/__main__.py store_sales_for_year --data ... --out ...

``--param name=value`` passes report parameters (integers and decimals are
converted; ``a,b`` becomes a tuple). ``--headings`` renames the columns to
the original report headings where they exist; ``--format`` picks Parquet
(default), CSV (with a header row) or JSON lines. Without ``--out`` the
first rows are printed. The output folder must not exist yet: the command
never replaces existing data.
"""

from __future__ import annotations

import argparse
import ast
import sys

from pedalytics.functions.headings import REPORT_HEADINGS, with_headings
from pedalytics.plans import (
    baskets, capacity, catalog, customers, delivery, discounts, documents, facts, fulfilment, history, models, production, quality, relationships,
    sales, sketches, store_profiles, stores,
)
from pedalytics.session import build_session

MODULES = (
    baskets, capacity, catalog, customers, delivery, discounts, documents, facts, fulfilment, history, models, production, quality, relationships,
    sales, sketches, store_profiles, stores,
)


def available_reports() -> dict:
    """Report functions by name: every function of the plan modules marked by ``report`` (writers excluded)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if getattr(fn, "is_report", False) and not name.startswith(("_", "write_")):
                found[name] = fn
    return found


def _value(text: str):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text
    return tuple(value) if isinstance(value, list) else value


def main(argv: list[str] | None = None) -> int:
    reports = available_reports()
    parser = argparse.ArgumentParser(prog="pedalytics", description="Run one pedalytics report.")
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("--data", required=True, help="folder holding the extracts ({name}.parquet)")
    parser.add_argument("--out", help="Parquet output folder (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="report parameter as name=value")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--headings", action="store_true", help="use the original report headings")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(text)
    spark = build_session(master=args.master, app_name=f"pedalytics-{args.report}")
    result = reports[args.report](spark, args.data, **params)
    if args.headings and args.report in REPORT_HEADINGS:
        result = with_headings(result, args.report, **params)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
