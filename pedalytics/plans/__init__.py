"""Report and job definitions, grouped by business area.

* ``history``: current orders (and the upserted table), revision history, status funnel
* ``stores``: in-store sales per store, baselines, quarter comparisons, ranks
* ``sales``: territory, category, channel, salesperson and largest-order reports
* ``discounts``: offer bridge, offer sales, coverage, rule violations, discount depth
* ``customers``: web spend segments (named view), tiers, transitions, cohorts, directory
* ``catalog``: top stocked products, product catalog, stock, margins, coverage
* ``production``: scrap, work-order costs and lead times, routing overruns and hours
* ``documents``: document-product bridge, owners, folder ancestry and subtrees
* ``quality``: clean and quarantined lines, validated work orders, reconciliation, duplicates
* ``delivery``: globe-section labels and sales per zone
* ``sketches``: approximate distinct customers, order-value quantiles, heavy hitters
* ``models``: RFM scores and clusters, store forecasts, work-order overrun classifier
"""
