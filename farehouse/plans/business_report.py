"""End-of-run report that writes the dashboard tables and logs the key metrics."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from farehouse.analytics.business import build_dashboard_views, key_metrics
from farehouse.functions.money import TOTAL_TYPE
from farehouse.session import run_concurrently
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import MARTS, UPDATED_AT, Table

log = logging.getLogger(__name__)

KEY_METRICS = Table(
    "report.key_metrics",
    {
        "metric": "string",
        "place": "int",
        "subject": "string",
        "value": TOTAL_TYPE,
        UPDATED_AT: "timestamp_ntz",
    },
    key=("metric", "place"),
)


def publish_business_report(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Write the dashboard views and key metrics to `report` in one transaction, then log and return the metrics."""
    with warehouse.transaction() as txn:
        views = build_dashboard_views({mart: txn.read(mart) for mart in MARTS})
        outputs = {
            Table(f"report.{name}", dict(view.dtypes)): view
            for name, view in views.items()
        }
        outputs[KEY_METRICS] = key_metrics(views, top)
        run_concurrently(
            warehouse.spark,
            *(partial(txn.replace, table, df) for table, df in outputs.items()),
        )

    metrics = warehouse.read(KEY_METRICS).drop(UPDATED_AT)
    for row in sorted(
        metrics.collect(),
        key=lambda row: (row.subject is not None, row.metric, row.place),
    ):
        rank_label = "" if row.subject is None else f" {row.place}. {row.subject}"
        log.info("%s%s: %s", row.metric, rank_label, row.value)
    return metrics
