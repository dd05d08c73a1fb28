from collections import Counter

import duckdb
import pytest

from helpdesk_lake.plans import bronze, feed, reports, silver_steps
from helpdesk_lake.plans.oracles import oracle_queries

QUERIES = {
    "reference_date": silver_steps.reference_date_query,
    "decode_status": silver_steps.decode_status_query,
    "exclude_ids_strict": silver_steps.exclude_ids_strict_query,
    "lookup_requester": silver_steps.lookup_requester_query,
    "lookup_assignee": silver_steps.lookup_assignee_query,
    "fallback_attributes": silver_steps.fallback_attributes_query,
    "directory_key_violations": silver_steps.directory_key_violations_query,
    "tag_origin": feed.tag_origin_query,
    "flatten_structs": feed.flatten_structs_query,
    "table_scan": bronze.table_scan_query,
    "service_levels": reports.service_levels_query,
    "ticket_backlog": reports.ticket_backlog_query,
}
TABLES = ["bronze_tickets", "people_directory", "ticket_feed", "ticket_pages"]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, tables, name):
    sql = oracle_queries()[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    got_df = QUERIES[name](spark, tables)
    assert got_df.columns == cols
    got = Counter(tuple(_norm(v) for v in r) for r in got_df.collect())
    assert got == want
