"""Readers for the raw inputs."""

from smeltery.sources.tables import read_table, PlantTables

__all__ = ["read_table", "PlantTables"]
