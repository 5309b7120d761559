"""storelens: trusted hourly store metrics from unreliable retail feeds, on Spark.

Three raw feeds land untouched (the store list, hourly door-counter readings
and till bills).  The library turns them into a bronze copy with lineage, a
typed and cleaned silver layer, and a gold store-hour table that joins door
counts to bill totals, then answers conversion and revenue questions over it.

Everything is a DataFrame -> DataFrame operator built from Spark's own
functions, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans the shuffles.  ``storelens.plans.jobs`` composes the operators into the
named jobs a data team runs; ``storelens.streaming`` keeps bronze and gold
current as rows land.
"""

from storelens.config import PipelineConfig, prepare_session

__all__ = ["PipelineConfig", "prepare_session"]
