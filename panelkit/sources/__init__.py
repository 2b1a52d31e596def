"""Readers, writers and extraction of the input tables."""

from panelkit.sources.locations import run_dir, shared_dir
from panelkit.sources.tables import read_table

__all__ = ["read_table", "run_dir", "shared_dir"]
