"""changeflow: a PySpark ingestion and change-data engine.

It reads landed API pages and exports, conforms loosely typed JSON and CSV records to typed
tables, applies change feeds, tombstones and snapshots to append-only, current-state (type 1)
and history (type 2) tables, and derives time-series views, reports and rollups from them.
Every operator is a DataFrame plan that Catalyst optimises; Python runs inside tasks only to
fetch, unzip or write files.
"""

__version__ = "0.1.0"
