"""reelhouse: a film catalog's data work as Spark jobs.

The catalog is five normalized tables (films, people, genres and the two link
tables).  The library folds them into nested search documents, keeps those
documents current with incremental and streaming syncs, serves the read API's
pages and lookups in bulk, renders admin listings, checks data quality and
applies the admin's edit feed as set-based changes.  Every operator is a
function from DataFrames to DataFrames; input and output stay at the edges
(``reelhouse.sources``, ``reelhouse.sinks``) and ``reelhouse.jobs`` wires them
into runnable jobs that take a folder of tables.
"""

from reelhouse.sources.catalog import Catalog, read_catalog

__all__ = ["Catalog", "read_catalog"]
