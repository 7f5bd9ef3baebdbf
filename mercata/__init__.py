"""mercata: marketplace and experiment analytics as Spark DataFrame jobs.

The package turns raw marketplace tables (orders, lines, payments, buyer
accounts, products, sellers), landed FX documents and experiment exposures into
conformed facts, dimensions, marts, dashboard measures, data-quality reports and
grouped experiment statistics.  Every job is a declarative DataFrame plan so that
Catalyst prunes columns, pushes filters into the Parquet scan and AQE re-plans
joins and partition counts at run time.

Layout:
  functions/  column expressions (dates, safe arithmetic, text, statistics)
  sources/    declared schemas, raw and FX readers, versioned table writer, CSV export
  operators/  reusable relational building blocks (checks, top-n, calendar, merge)
  plans/      the jobs: facts, customers, cohorts, monthly, delivery, items,
              experiments, grounding, quality, warehouse build
  streaming/  Structured Streaming versions of the FX landing and exposure counts
"""

__version__ = "0.1.0"
