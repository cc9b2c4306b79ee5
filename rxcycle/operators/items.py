"""Typed-attribute items: each attribute is an object ``{'S': text}`` or ``{'N': number}``.

Store dumps hold one such object per line, in either quote style. They are
parsed with ``from_json`` into a map of attribute to ``S``/``N`` text; a
truncated or empty line parses to NULL and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ITEM_ATTRIBUTES, NUMBER_ATTRIBUTES, STORE_COLUMNS, STORE_KEY
from .history import last_write_wins

TYPED_MAP = "map<string, struct<S: string, N: string>>"
TYPED_CELL = "struct<S: string, N: string>"


def _kind(attribute: str) -> str:
    return "N" if attribute in NUMBER_ATTRIBUTES else "S"


def parsed_items(exports: DataFrame) -> DataFrame:
    """``export_file, line_no, attrs``: lines that parse as a complete object.

    Both quote styles are read and apostrophes inside values are kept.
    """
    return (exports.select("export_file", "line_no",
                           F.from_json("body", TYPED_MAP,
                                       {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
                           .alias("attrs"))
            .where(F.col("attrs").isNotNull()))


def flat_items(exports: DataFrame) -> DataFrame:
    """One column per attribute: ``<attribute>_S`` or ``<attribute>_N``, text as written."""
    parsed = parsed_items(exports)
    return parsed.select(
        "export_file", "line_no",
        *[F.col("attrs").getItem(a).getField(_kind(a)).alias(f"{a}_{_kind(a)}")
          for a in ITEM_ATTRIBUTES])


def item_attributes(exports: DataFrame) -> DataFrame:
    """One row per attribute of each parsed line: ``attribute, s_value, n_value``."""
    return (parsed_items(exports)
            .select("export_file", "line_no", F.explode("attrs").alias("attribute", "value"))
            .select("export_file", "line_no", "attribute",
                    F.col("value").getField("S").alias("s_value"),
                    F.col("value").getField("N").alias("n_value")))


def exported_store_items(exports: DataFrame) -> DataFrame:
    """Parsed exports as store items, ``export_file`` and ``line_no`` kept for ordering."""
    flat = flat_items(exports)
    cols = {a: F.col(f"{a}_{_kind(a)}") for a in ITEM_ATTRIBUTES}
    cols["total_amount"] = cols["total_amount"].try_cast("decimal(18,2)")
    return flat.select("export_file", "line_no", *[cols[c].alias(c) for c in STORE_COLUMNS])


def exported_keys(exports: DataFrame) -> DataFrame:
    """Distinct store keys named by parsed export lines."""
    return exported_store_items(exports).select(*STORE_KEY).distinct()


def upsert(store: DataFrame, load: DataFrame, order_cols: list[str]) -> DataFrame:
    """Merge ``load`` into ``store`` by key: last write (by ``order_cols``) wins, nothing deleted.

    A loaded item replaces a stored one whole; items whose key is not loaded
    stay. Because ``nextDate`` is part of the key, a moved due date adds an
    item and keeps the old one. Applying the same load twice changes nothing.
    """
    latest = last_write_wins(load, order_cols).select(*STORE_COLUMNS)
    kept = (store.select(*STORE_COLUMNS)
            .join(latest.select(*STORE_KEY), STORE_KEY, "left_anti").select(*STORE_COLUMNS))
    return kept.unionByName(latest)


def typed_cells(store: DataFrame) -> DataFrame:
    """Store items with every attribute rendered as a one-attribute JSON object.

    ``total_amount`` becomes ``{"N":"<decimal>"}``, everything else
    ``{"S":"<text>"}``; reading the ``S`` or ``N`` back gives the value exactly.
    """
    def cell(c: str):
        value = F.col(c).cast("string")
        return F.when(F.col(c).isNotNull(), F.to_json(F.struct(value.alias(_kind(c)))))
    return store.select(*[cell(c).alias(c) for c in STORE_COLUMNS])


def from_typed_cells(cells: DataFrame) -> DataFrame:
    """Inverse of :func:`typed_cells`: the ``S``/``N`` text of each cell, amounts as decimals."""
    def value(c: str):
        text = F.from_json(F.col(c), TYPED_CELL).getField(_kind(c))
        return text.try_cast("decimal(18,2)") if c in NUMBER_ATTRIBUTES else text
    return cells.select(*[value(c).alias(c) for c in STORE_COLUMNS])


def json_items(store: DataFrame) -> DataFrame:
    """``pharmacy_code, tableKey, nextDate, json``: each item as a plain JSON object.

    The amount is a JSON number: whole amounts as integers (``28``), others
    without trailing zeros (``-1.5``); other attributes are strings.
    """
    attrs = [F.col(c).cast("variant").alias(c) if c in NUMBER_ATTRIBUTES else F.col(c)
             for c in ITEM_ATTRIBUTES]
    return store.select(*STORE_KEY, F.to_json(F.struct(*attrs)).alias("json"))
