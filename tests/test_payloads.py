"""Payload decoding, poll outcomes and snapshots on hand-made responses (made up for the test)."""

import pytest

from marketlake.operators import ingest as ing
from tests.helpers import at, frame


def E(x):
    return '{"name":"Ethereum","tvl":%s}' % x


CASES = [
    # (payload_id, status, body, expected status, expected tvl)
    (1, 200, '[{"name":"Solana","tvl":5}, %s]' % E("100.5"), "ok", 100.5),
    (2, 200, "[%s, %s]" % (E(1), E(2)), "ok", 1.0),
    (3, 200, "[%s]" % E('"2.5"'), "ok", 2.5),
    (4, 200, "[%s, 1]" % E(8), "ok", 8.0),
    (5, 200, '[{"name":"ethereum","tvl":1}]', "chain_not_found", None),
    (6, 200, "[]", "chain_not_found", None),
    (7, 200, "[%s, %s]" % (E("null"), E(2)), "bad_tvl", None),
    (8, 500, "[%s]" % E(1), "http_error", None),
    (9, None, None, "http_error", None),
    (10, 200, "<html>", "bad_json", None),
    (11, 200, E(1), "bad_json", None),
    (12, 200, '[{"tvl":1}, %s]' % E(7), "ok", 7.0),
    (13, 200, "[%s]" % E("true"), "bad_tvl", None),
    (14, 200, "[%s]" % E('"nan"'), "bad_tvl", None),
    (15, 200, "[%s]" % E('"Infinity"'), "bad_tvl", None),
    (16, 200, "[%s]" % E('"1_000"'), "bad_tvl", None),
    (17, 200, "[%s]" % E('""'), "bad_tvl", None),
    (18, 200, '[{"name":" Ethereum","tvl":3}, "Ethereum", %s]' % E(4), "ok", 4.0),
    (19, 200, '[{"name":"Ethereum","tvl":1', "bad_json", None),
    (20, 429, "rate limited", "http_error", None),
    (21, 200, "[%s]" % E(-3), "ok", -3.0),
    (22, 200, '[{"name":"Ethereum"}]', "bad_tvl", None),
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(pid, "chainstats", at(hours=pid), status, body) for pid, status, body, _, _ in CASES]
    return frame(spark, "payloads", rows)


def test_every_case_gets_its_status(payloads):
    got = {r["payload_id"]: (r["status"], r["tvl_usd"]) for r in ing.poll_outcomes(payloads).collect()}
    assert got == {pid: (status, tvl) for pid, _, _, status, tvl in CASES}


def test_snapshots_are_exactly_the_ok_outcomes(payloads):
    snaps = ing.to_snapshots(ing.poll_outcomes(payloads)).collect()
    assert sorted(r["tvl_usd"] for r in snaps) == sorted(t for *_, s, t in CASES if s == "ok")
    first = [r for r in snaps if r["tvl_usd"] == 100.5][0]
    assert first["timestamp"] == int(at(hours=1).timestamp() * 1000)
    assert first["source"] == "chainstats" and first["day"].isoformat() == "2025-03-03"


def test_duplicate_payload_rows_give_duplicate_snapshots(spark):
    row = (1, "chainstats", at(), 200, "[%s]" % E(1))
    snaps = ing.to_snapshots(ing.poll_outcomes(frame(spark, "payloads", [row, row]))).collect()
    assert len(snaps) == 2


def test_empty_batch_gives_no_rows(spark):
    assert ing.to_snapshots(ing.poll_outcomes(frame(spark, "payloads", []))).count() == 0


def test_chain_panel_first_named_entry_decides(spark):
    body = ('[{"name":"A","tvl":1}, 7, {"name":"B","tvl":"x"}, {"name":"A","tvl":2}, {"name":"B","tvl":3},'
            ' {"name":5,"tvl":9}, {"name":"Ünï","tvl":"4.5"}]')
    ledger = '{"asof": 1, "data": [{"chain":"A","tvl_usd":"10"}, {"chain":"C","tvl_usd":null}]}'
    rows = [(1, "chainstats", at(), 200, body), (1, "chainstats", at(), 200, body),
            (2, "ledgerlens", at(1), 200, ledger), (3, "ledgerlens", at(2), 200, "[]"),
            (4, "other", at(3), 200, body)]
    got = sorted((r["payload_id"], r["chain"], r["pos"], r["tvl_usd"])
                 for r in ing.chain_panel(frame(spark, "payloads", rows)).collect())
    assert got == [(1, "A", 0, 1.0), (1, "Ünï", 6, 4.5), (2, "A", 0, 10.0)]


def test_each_source_uses_its_own_transform(spark):
    rows = [(1, "chainstats", at(), 200, "[%s]" % E(1)),
            (2, "ledgerlens", at(1), 200, '{"data":[{"chain":"Ethereum","tvl_usd":"2"}]}'),
            (3, "ledgerlens", at(2), 200, "[%s]" % E(3)),
            (4, "unknown", at(3), 200, "[%s]" % E(4))]
    got = sorted((r["source"], r["tvl_usd"]) for r in ing.ingest(frame(spark, "payloads", rows)).collect())
    assert got == [("chainstats", 1.0), ("ledgerlens", 2.0)]


def test_poll_health_statuses(spark):
    rows = [(1, "chainstats", at(), 200, "[]"), (2, "ledgerlens", at(), 200, '{"asof":1}'),
            (3, "ledgerlens", at(), None, None), (4, "chainstats", at(), 200, '{"a":1}')]
    got = {r["payload_id"]: r["status"] for r in ing.poll_health(frame(spark, "payloads", rows)).collect()}
    assert got == {1: "ok", 2: "bad_json", 3: "http_error", 4: "bad_json"}


def test_no_shuffle_between_payload_and_outcome(spark):
    df = ing.poll_outcomes(spark.read.schema("payload_id long, source string, fetched_at timestamp, "
                                             "http_status int, body string").parquet(spark_empty_dir(spark)))
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def spark_empty_dir(spark):
    import tempfile
    path = tempfile.mkdtemp(prefix="payloads-")
    frame(spark, "payloads", [(1, "chainstats", at(), 200, "[]")]).write.mode("overwrite").parquet(path + "/p")
    return path + "/p"
