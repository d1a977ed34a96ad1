"""Structured Streaming jobs.

No job uses a watermark: readings can arrive days late and must still be counted, and one bad device clock
could advance a watermark by years. Per-reading state is kept in time-partitioned warehouse tables instead.
Each micro-batch reads only the time ranges it affects and appends changed rows as new versions, without
rewriting existing data. Spark's state store holds only state that is bounded by the number of devices.
"""
