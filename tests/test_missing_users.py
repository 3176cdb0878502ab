"""Delivered users are listed until their address is registered."""

import datetime as dt
import json

from userlake.schemas import API_RESPONSES, USER_RECORDS
from userlake.streaming.jobs import read_table_stream
from userlake.streaming.missing_users import missing_users, start_missing_users

T = dt.datetime(2024, 3, 1)


def test_users_leave_the_list_when_their_address_arrives(spark, scratch):
    def land(table, schema, *rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/tables/{table}.parquet")

    def response(i, *emails, status=200):
        return i, T + dt.timedelta(days=i), len(emails), status, json.dumps([{"id": n, "email": e} for n, e in enumerate(emails)])

    def record(email):
        return None, "Ana", email, "Natal", 1.0, "2024", 1, T

    def missing():
        """What is listed after a restart from the checkpoints."""
        sources = [read_table_stream(spark, f"{scratch}/tables", t) for t in ("api_responses", "user_records")]
        for query in start_missing_users(*sources, f"{scratch}/out"):
            query.awaitTermination()
        rows = missing_users(spark, f"{scratch}/out").collect()
        assert all(r.requested_at == T + dt.timedelta(days=r.response_id) for r in rows)
        return sorted((r.response_id, r.item, r.email) for r in rows)

    # Invented deliveries: a failed one, users without an address, one user delivered twice.
    assert missing_users(spark, f"{scratch}/out").collect() == []
    land("user_records", USER_RECORDS, record("b@x.com"), record("b@x.com"), record(None), record("  "))
    land("api_responses", API_RESPONSES, response(1, " A@x.com", "B@x.com ", None, " "), response(2, "c@x.com", status=500))
    assert missing() == [(1, 1, " A@x.com")]
    land("api_responses", API_RESPONSES, response(3, "d@x.com", "a@X.com"), response(4))
    assert missing() == missing() == [(1, 1, " A@x.com"), (3, 1, "d@x.com"), (3, 2, "a@X.com")]
    land("user_records", USER_RECORDS, record("a@x.com\t"), record("e@x.com"))
    assert missing() == [(3, 1, "d@x.com")]
