"""Register warehouse tables as Spark SQL views with the same names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from farehouse.functions.rows import quoted
from farehouse.sources.batches import empty_select_sql
from farehouse.sources.warehouse import Warehouse


def register_views(
    warehouse: Warehouse, table_names: Iterable[str] | None = None
) -> None:
    """Create a view such as `gold.daily_trip_summary` in the session's catalog for the named tables, by default all.

    A view shows the table as it is now. Register again after a run to move the views on.
    """
    table_states = warehouse.stored_tables()
    for name in table_states if table_names is None else table_names:
        layer, table = name.split(".")
        state, path = table_states[name], warehouse.path(layer, table)
        # Dropping a schema deletes its location, so keep that location separate from the table data.
        schema_location = warehouse.path("_catalog", layer).replace("'", "\\'")
        warehouse.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{schema_location}'"
        )
        selects = [
            empty_select_sql(state.columns),
            *(
                _folder_select_sql(state.columns, path, folder)
                for folder in state.folders
            ),
        ]
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects)}"
        )


def _folder_select_sql(schema: Mapping[str, str], table_path: str, folder: str) -> str:
    """Build a SELECT for a batch or one of its partitions. Partition values are stored in the path, not the files."""
    partition_col, _, value = folder.partition("/")[2].partition("=")
    exprs = (
        f"try_cast('{value}' AS {dtype})" if name == partition_col else quoted(name)
        for name, dtype in schema.items()
    )
    return f"SELECT {', '.join(exprs)} FROM parquet.{quoted(f'{table_path}/{folder}')}"
