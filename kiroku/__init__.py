"""kiroku: Spark jobs for migrating and reconciling legacy business data.

The package reads legacy line files (delimited, fixed-width, flagged CSV, workbook
rows), repairs and types them, translates codes through crosswalks, reconciles
loads against each other and exports tables by key and period.  Every step is a
``DataFrame -> DataFrame`` function built from Spark's native expressions, so
Catalyst can prune, push down and fuse the work.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
