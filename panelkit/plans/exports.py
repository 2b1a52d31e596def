"""CSV exports that read back exactly what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.panel import load_panel
from panelkit.schema import LEAGUE_AVERAGES_SCHEMA, PANEL_COLUMNS, PANEL_SCHEMA
from panelkit.sources import read_table, run_dir
from panelkit.sources.csv import read_csv, write_csv


def export_panel_csv(spark: SparkSession, panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as a headed CSV folder and read it back under its schema."""
    write_csv(panel.select(*PANEL_COLUMNS), path)
    return read_csv(spark, path, PANEL_SCHEMA)


def export_league_averages(spark: SparkSession, averages: DataFrame, path: str) -> DataFrame:
    """Write league averages as headed CSV in row_no order (separator rows kept)
    and read them back under the declared schema."""
    ordered = averages.select(*LEAGUE_AVERAGES_SCHEMA.fieldNames()).orderBy("row_no")
    write_csv(ordered, path)
    return read_csv(spark, path, LEAGUE_AVERAGES_SCHEMA)


def run_panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return export_panel_csv(spark, load_panel(spark, root), run_dir(spark, "panel-csv"))


def run_league_averages_export(spark: SparkSession, root: str) -> DataFrame:
    return export_league_averages(spark, read_table(spark, root, "league_averages"),
                                  run_dir(spark, "league-averages-csv"))


LEAGUE_AVERAGES_EXPORT_SQL = f"SELECT {', '.join(LEAGUE_AVERAGES_SCHEMA.fieldNames())} FROM league_averages"
