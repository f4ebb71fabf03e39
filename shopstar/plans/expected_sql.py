"""Expected SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<query>.sql`` file is one statement over the raw tables
registered as views under their own names; it builds on a shared prelude
of common table expressions (the star schema, distinct feed events or
distinct price changes). Tests run these statements and compare them with
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

FEED_QUERIES = {
    "late_events_report", "cart_version_changes", "deleted_carts_report", "feed_landing_delay_profile",
    "apply_cart_feed", "shopper_sessions", "cart_conversion", "shopper_sessions_stream", "stream_feed_dedup", "stream_hourly_feed_counts",
    "stream_invalid_line_counts", "stream_feed_to_fact", "stream_current_revenue_by_day", "refresh_star_incremental",
}
PRICE_QUERIES = {"product_price_history", "latest_product_prices", "cart_lines_with_price_in_force", "stock_run_outs"}
PRELUDES = ("star_views", "feed_views", "price_views")


def _prelude(name: str) -> str:
    if name in FEED_QUERIES:
        return "feed_views"
    if name in PRICE_QUERIES:
        return "price_views"
    return "star_views"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def expected_sql(name: str) -> str:
    """The full statement for query ``name``: prelude plus the query body."""
    prelude = _strip_comments((SQL_DIR / f"{_prelude(name)}.sql").read_text())
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    if body[:4].upper() == "WITH":
        return f"{prelude},\n{body[4:].lstrip()}"
    return f"{prelude}\n{body}"


def available() -> list[str]:
    """Names of the queries that have expected SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PRELUDES)
