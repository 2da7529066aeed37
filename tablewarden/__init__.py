"""tablewarden: keep related tables correct with Spark.

The library loads files into typed tables, checks row rules, keys and foreign
keys as distributed DataFrame jobs, reports or quarantines the rows that break
them, applies batch inserts, updates and deletes under the same rules, and reads
along the declared relationships.  The shipped configuration is a 20-table
hospital model (:mod:`tablewarden.hospital`).
"""

from tablewarden.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
