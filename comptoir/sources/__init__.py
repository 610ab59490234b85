"""Readers and writers at the edges: landed line tables, CSV files, the
object-store listing."""
