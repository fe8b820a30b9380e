"""Reference SQL of the jobs, for DuckDB over the same tables registered as views by name.

Each ``sql/<job>.sql`` states what the job of that name returns, written independently of the
Spark plan (row by row, with plain joins and subqueries). Tests compare the jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

#: Streaming jobs return what a batch job does, so they share its query.
SAME_RESULT = {
    "streaming_national_mean": "national_mean",
    "streaming_rule_impact": "rule_impact",
    "streaming_lognormal_summary": "lognormal_summary",
}


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job with a reference query."""
    found = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_FOLDER.glob("*.sql"))}
    return found | {job: found[batch] for job, batch in SAME_RESULT.items()}
