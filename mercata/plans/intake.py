"""Taking in new extracts of order lines that may overlap what is loaded.

Each line of an extract is checked: is it loaded already, does the extract repeat it, and are
its order, product and seller known?  Lines without a fault become one more part of the loaded
table; the others are reported.  A stored filter of the loaded lines tells which lines of the
extract can be there at all, so only these are looked up and a wholly new extract never
touches the loaded rows.  Two intakes at once add no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.known_keys import filter_size, key_filter, maybe_known
from mercata.session import cut_lineage
from mercata.sources.raw import RawTables
from mercata.sources.schemas import RAW_SCHEMAS
from mercata.sources.tables import Tables, update, write_version

LINES, KNOWN_LINES = "order_lines", "order_lines_known"
LINE_KEY = ["order_id", "order_item_id"]
FAULTS = ["already_loaded", "repeated", "unknown_order", "unknown_product", "unknown_seller"]


def checked_lines(extract: DataFrame, loaded: DataFrame | None, raw: RawTables) -> DataFrame:
    """One row per line of ``extract``: extract_rows and a flag for each fault.

    ``loaded`` holds the keys of loaded lines; orders, products and sellers are those of ``raw``.
    """
    rows = extract
    parents = {"order": ("order_id", raw.shop_orders), "product": ("product_id", raw.catalog_products),
               "seller": ("seller_id", raw.merchants)}
    for name, (key, parent) in parents.items():
        found = parent.select(key, F.lit(True).alias(f"has_{name}"))
        rows = rows.join(found, key, "left")
    lines = rows.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("extract_rows"),
        *[F.max(F.col(f"has_{name}").isNull()).alias(f"unknown_{name}") for name in parents])
    if loaded is None:
        lines = lines.withColumn("already_loaded", F.lit(False))
    else:
        lines = lines.join(loaded.select(*LINE_KEY).distinct().withColumn("already_loaded", F.lit(True)), LINE_KEY, "left")
    return lines.select(*LINE_KEY, "extract_rows", F.coalesce("already_loaded", F.lit(False)).alias("already_loaded"),
                        (F.col("extract_rows") > 1).alias("repeated"), *FAULTS[2:])


def order_lines_intake(extract: DataFrame, raw: RawTables, root: str) -> DataFrame:
    """Add the sound lines of ``extract`` to the loaded order lines under ``root``; return the others with their faults."""
    extract, report = extract.select(*RAW_SCHEMAS[LINES].names), {}

    def take_in(tables: Tables) -> dict[str, dict[str, str]]:
        size, known = None, None
        if KNOWN_LINES in tables and (size := filter_size(tables.read(KNOWN_LINES))):
            known = cut_lineage(maybe_known(extract, LINE_KEY, tables.read(KNOWN_LINES), size))
        loaded = tables.read(LINES, RAW_SCHEMAS[LINES]) if LINES in tables else None
        if known is not None:
            loaded = None if known.isEmpty() else loaded.join(known, LINE_KEY, "left_semi")
        lines = report["lines"] = cut_lineage(checked_lines(extract, loaded, raw))
        sound = lines.where(~F.expr(" OR ".join(FAULTS)))
        if sound.isEmpty():
            return {}
        path = write_version(extract.join(sound, LINE_KEY, "left_semi"), root, LINES)
        parts = tables.parts.get(LINES, {}) | {path.rpartition("/")[2]: path}
        added = Tables(tables.spark, root, parts={LINES: parts if size is None else {"new": path}}).read(LINES, RAW_SCHEMAS[LINES])
        bitmaps = write_version(key_filter(added, LINE_KEY, size), root, KNOWN_LINES)
        older = {} if size is None else tables.parts[KNOWN_LINES]
        return {LINES: parts, KNOWN_LINES: older | {bitmaps.rpartition("/")[2]: bitmaps}}

    update(raw.spark, root, [LINES], take_in)
    return report["lines"].where(" OR ".join(FAULTS))
