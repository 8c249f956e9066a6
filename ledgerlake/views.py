"""Expose lake tables as SQL views for notebooks and ad hoc queries."""

from ledgerlake.lake import Lake
from ledgerlake.marts import MARTS
from ledgerlake.tables import TABLES


def register_views(lake: Lake, mentioned_in: str | None = None) -> None:
    """Register the temporary views `bronze_<table>`, `silver_<table>` and `gold_<mart>`.

    A view's file listing is fixed at creation, so register again after a load. Listing is slow for
    large tables; pass a query as `mentioned_in` to register only the views whose names it contains.
    """
    layers = {
        "bronze": (TABLES, lambda name: lake.log(name).drop("cdc_priority")),
        "silver": (TABLES, lambda name: lake.silver(name).read()),
        "gold": (MARTS, lambda name: MARTS[name].table(lake).read()),
    }
    for layer, (table_names, read_table) in layers.items():
        for name in table_names:
            view_name = f"{layer}_{name}"
            if mentioned_in is None or view_name in mentioned_in.lower():
                read_table(name).createOrReplaceTempView(view_name)
