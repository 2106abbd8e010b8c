"""Column expressions shared by the loads.

All helpers return native Spark columns, so they stay inside whole-stage
code generation and never leave the JVM.
"""
