"""Demand zones for ride pickups, built on Spark.

The package learns geographic demand zones from ride pickups with k-means,
assigns rides to their nearest zone, reports demand per zone and time, and
moves rides through keyed JSON messages in batch and Structured Streaming.
Every public function maps DataFrames to DataFrames; only the small list of
zone centres is ever brought to the driver.
"""

from ridezones.operators.zones import ZoneModel

__all__ = ["ZoneModel"]
