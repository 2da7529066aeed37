"""DuckDB statements that state what the hospital jobs return.

Each ``<job>.sql`` file beside this module computes the same result as the
Spark job of that name, over the tables registered as views under their own
names.  They are an independent second implementation used to test the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

#: Jobs that must return what another job returns.
SAME_RESULT = {
    "load_restart": "hospital_load",
    "appointment_stream_audit": "appointment_batch_audit",
    "payment_stream_ingest": "payment_feed_ingest",
}


def oracle_queries() -> dict[str, str]:
    """{job name: DuckDB SQL} for every job that has a statement."""
    found = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    return found | {name: found[same] for name, same in SAME_RESULT.items()}
