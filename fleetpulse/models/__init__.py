"""Lightweight models trained on telemetry with Spark aggregations.

Sums use integers or decimals, so training is deterministic regardless of how the input is partitioned.
"""
