"""accesslens: web access-log analytics on Apache Spark.

Raw tab-separated request logs become a typed access table (time, URL, bytes,
client address, content key and city); malformed lines are set aside with a
reason; daily reports (views and bytes per video, top videos per city) are built
from the table and published so that any day can be rerun safely.

Everything is expressed with the DataFrame / SQL API so that Catalyst can push
filters, prune columns and plan the joins; no Python UDF runs in a hot path.
"""

__version__ = "0.1.0"
