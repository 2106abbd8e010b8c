"""smeltery: blast-furnace plant data processing as Spark DataFrame jobs.

The package turns raw plant inputs (lab sheet readings, report workbook cells,
hourly charge reports, hopper configuration history, storage listings and the
material master) into keyed, cleaned tables, and keeps them current with
batch and Structured Streaming jobs.

Layout:
  functions/   column expressions: number and label cleaning, plant calendar
  sources/     readers for the raw tables, storage listings and workbooks
  operators/   DataFrame -> DataFrame building blocks (joins, windows, sinks)
  plans/       end-to-end loads composed from the operators
  streaming/   continuous versions of the loads with checkpointed state
"""

__version__ = "0.1.0"
