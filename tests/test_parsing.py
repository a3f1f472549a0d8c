"""Record-line parsing on small lines built here, including malformed ones.

The lines below are made up for the tests; they imitate the feeds' layouts.
"""

import datetime as dt

from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.plans.loading import feed_rejects
from flightlake.sources import feeds

T0 = dt.datetime(2024, 1, 1)


def lines(spark, texts, name="f.txt"):
    rows = [(name, i + 1, t, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string, received_at timestamp")


def engine_line(**override):
    values = {k: f"v{i}" for i, k in enumerate(ENGINE_INFO_FIELDS)}
    values.update(override)
    return ";".join(f"{k}={v}" for k, v in values.items())


def test_aircraft_type_lines(spark):
    texts = [
        "A1|2|MAKER|maker |2020-01-02T03:04:05|N|1",
        "A1|2|MAKER|MAKER|2020-01-02T03:04:05|N|1",  # repeated below
        "A1|2|MAKER|MAKER|2020-01-02T03:04:05|N|1",
        "A2|two|MAKER|MAKER|2020-01-02T03:04:05|N|1",
        'A3|2|"MAKER|MAKER|2020-01-02T03:04:05||1|extra',
        "A4|2|MAKER",
        "",
        "A5 |+3|MAKER|MAKER|2020|Y |-7",
        "A6| 2|MAKER|MAKER|2020|N|1",
    ]
    parsed = feeds.parse_aircraft_types(lines(spark, texts))
    reasons = {r["line_no"]: r[feeds.REASON] for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "bad_integer", 5: None, 6: "too_few_fields",
                       7: "empty_line", 8: None, 9: "bad_integer"}
    ok = {r["line_no"]: r for r in feeds.accepted(parsed, keep=("line_no",)).collect()}
    assert ok[1]["SRC_ARFRMR_NM"] == "maker "
    assert ok[5]["VLD_ARFRMR_NM"] == '"MAKER' and ok[5]["LGCL_DEL_IND"] is None
    assert ok[8]["AIRCRFT_TYP_CD"] == "A5 " and ok[8]["NO_OF_ENGS"] == 3 and ok[8]["JOB_CONTROL_ID"] == -7
    assert len(ok) == 5


def test_engine_info_lines(spark):
    good = engine_line()
    texts = [
        good + ";",
        good,
        engine_line(TAIL_NUMBER="a=b") + ";",
        engine_line(AIRPORT_DEPART="") + ";",
        ";".join(good.split(";")[:12]) + ";",
        good + ";EXTRA=1;",
        good.replace("FFD_ID=v0;AIRCRAFT_TYPE=v1", "AIRCRAFT_TYPE=v1;FFD_ID=v0"),
        good.replace("TAIL_NUMBER=v3", "TAIL_NUMBER v3"),
        "",
        good + ";;",
    ]
    parsed = feeds.parse_engine_info(lines(spark, texts))
    reasons = {r["line_no"]: r[feeds.REASON] for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "too_few_fields", 6: None, 7: "key_mismatch",
                       8: "missing_equals", 9: "empty_line", 10: None}
    ok = {r["line_no"]: r for r in feeds.accepted(parsed, keep=("line_no",)).collect()}
    assert ok[3]["TAIL_NUMBER"] == "a=b"
    assert ok[4]["AIRPORT_DEPART"] == ""
    assert ok[6]["FILE_TYPE"] == "v12"


def test_legacy_typed_rejects(spark):
    base = ["CUSTOMER_CODE=X", "TAIL_NUMBER=T", "FLIGHT_RECORD_NUMBER=12", "EXPORT_CONFIG_VERSION=0",
            "FLIGHT_NUMBER=007", "FLIGHT_DATE_EXACT=d", "DECODE_GENERATION_TIME=d", "AIRPORT_DEPART=A",
            "AIRPORT_ARRIVAL=B", "FILE_TYPE=F"]
    texts = [";".join(base),
             ";".join(base).replace("=12", "=R12345"),
             ";".join(base).replace("EXPORT_CONFIG_VERSION=0", "EXPORT_CONFIG_VERSION="),
             ";".join(base[:8])]
    typed = {r["line_no"]: r[feeds.REASON] for r in feeds.parse_legacy_flights(lines(spark, texts), True).collect()}
    plain = {r["line_no"]: r[feeds.REASON] for r in feeds.parse_legacy_flights(lines(spark, texts)).collect()}
    assert typed == {1: None, 2: "bad_integer", 3: "bad_integer", 4: "too_few_fields"}
    assert plain == {1: None, 2: None, 3: None, 4: "too_few_fields"}
    row = feeds.accepted(feeds.parse_legacy_flights(lines(spark, texts[:1]), True)).first()
    assert row["FLIGHT_RECORD_NUMBER"] == 12 and row["FLIGHT_NUMBER"] == "007"


def test_reject_report_counts_repeats(spark):
    a = lines(spark, ["", "", "A|1"])
    e = lines(spark, [engine_line(), "x"])
    f = lines(spark, ["y"])
    got = sorted((r["feed"], r["reason"]) for r in feed_rejects(a, e, f).collect())
    assert got == [("aircraft_type_feed", "empty_line"), ("aircraft_type_feed", "empty_line"),
                   ("aircraft_type_feed", "too_few_fields"), ("engine_info_feed", "too_few_fields"),
                   ("flight_record_feed", "too_few_fields")]
