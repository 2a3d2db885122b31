"""Descriptive analytics.

Arguments named ``crashes`` are crash records from ``warehouse.facts.prepare_crash_records`` or
``Warehouse.crashes``, and ``population`` is the long-format population fact table. FSI stands for fatal and
serious casualties.

Every function first reduces the crashes with a partial aggregation. Unpartitioned windows run only on the
aggregated result, which has one row per area, year or distinct score.
"""
