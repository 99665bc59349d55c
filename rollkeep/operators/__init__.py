"""DataFrame transformations over measurements.

A measurement is a wide table with a ``time`` column, string tags and value fields. The tags that
identify a series are its ``keys``. Data may be heavily skewed towards one series, so no operator sends all of
a series' raw rows to one task. Rows are first aggregated or partitioned by time, and a window over a whole
series processes only per-bin summaries, whose count depends on the time range rather than the data volume.
"""
