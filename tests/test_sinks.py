"""Stored outputs: export files, JSON lines, profile documents and schema checks."""

from __future__ import annotations

import glob
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import fixture_tables
from crema.operators import profiles as P
from crema.plans import audience_jobs as AJ
from crema.plans import profile_jobs as PJ
from crema.plans import report_jobs as RJ
from crema.sources.sinks import export_audience, read_profiles, write_profiles
from crema.sources.tables import SchemaMismatch, load_tables


def read_bytes(folder: str) -> bytes:
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{folder}/part-*")))


def test_export_lines_are_crlf_in_member_order(spark, workdir):
    # made-up members and phone numbers for the test
    df = spark.createDataFrame(
        [(30, "13800000000"), (2, None), (100, "电话 x"), (7, "null")], "member_id bigint, phone string"
    ).repartition(3)
    export_audience(df, f"{workdir}/member.txt")
    data = read_bytes(f"{workdir}/member.txt")
    assert data == "[2,null]\r\n[7,null]\r\n[30,13800000000]\r\n[100,电话 x]\r\n".encode("utf-8")


def test_audience_export_writes_first_page(spark, sf001, workdir):
    page = AJ.audience_export(spark, sf001, limit=5, out=workdir)
    ids = [r.member_id for r in page.collect()]
    assert ids == sorted(ids) and len(ids) == 5
    lines = read_bytes(f"{workdir}/member.txt").decode("utf-8").split("\r\n")
    assert lines[-1] == "" and len(lines) == 6
    assert [int(x[1:].split(",")[0]) for x in lines[:-1]] == ids


def test_profile_store_round_trip_and_rerun(spark, workdir):
    profiles = P.build_profiles(fixture_tables(spark))
    write_profiles(profiles, f"{workdir}/p")
    write_profiles(profiles, f"{workdir}/p")
    back = read_profiles(spark, f"{workdir}/p")
    assert sorted(back.collect()) == sorted(profiles.collect())


def test_profile_documents(spark):
    docs = {r.member_id: json.loads(r.document) for r in PJ.profile_documents(P.build_profiles(fixture_tables(spark))).collect()}
    assert docs[1]["memberId"] == 1 and docs[1]["favGoods"] == [1, 2]
    assert docs[1]["freeCouponTime"] == ["2019-11-10", "2019-11-23"]
    assert docs[1]["orderMoney"] == 50.0 and docs[1]["chargeMoney"] == 70.0
    assert docs[1]["feedBack"] == 4 and docs[1]["subOpenId"] == "oid1"
    assert docs[6]["favGoods"] == [] and "chargeMoney" not in docs[6]
    assert "phone" not in docs[4] and "orderCount" not in docs[4]
    assert list(docs[1]) == [
        "memberId", "phone", "sex", "channel", "subOpenId", "address", "regTime", "orderCount",
        "orderTime", "orderMoney", "favGoods", "freeCouponTime", "couponTimes", "chargeMoney",
        "overTime", "feedBack",
    ]


def test_profile_document_export_file(spark, sf001, workdir):
    docs = PJ.profile_document_export(spark, sf001, out=workdir)
    lines = read_bytes(workdir).decode("utf-8").splitlines()
    assert len(lines) == docs.count() == load_tables(spark, sf001).members.count()
    parsed = [json.loads(x) for x in lines]
    assert all("memberId" in d for d in parsed)


def test_json_reports_leave_out_nulls(spark, sf001, workdir):
    RJ.member_overview_report(spark, sf001, out=workdir)
    (record,) = [json.loads(x) for x in read_bytes(workdir).decode().splitlines()]
    assert record["sex_counts"][0] == {"members": record["sex_counts"][0]["members"]}
    assert set(record) >= {"registered", "completed", "ordered_once", "ordered_again", "with_coupon"}


def test_audit_and_signup_outputs(spark, sf001, workdir):
    audit = {(r.table_name, r.check): r.rows for r in RJ.source_table_audit(spark, sf001, out=f"{workdir}/a").collect()}
    assert audit[("coupons", "rows")] == 12 and audit[("members", "repeated_rows")] == 0
    from crema.plans.date_jobs import signup_time_cleaning

    clean = signup_time_cleaning(spark, sf001, out=f"{workdir}/s")
    quarantine = spark.read.parquet(f"{workdir}/s/quarantine")
    bad = clean.where("signup_time IS NULL").join(quarantine, "row_id").count()
    assert quarantine.count() == bad > 0
    assert quarantine.where("trim(signup_text) = ''").count() == 0


def test_wrong_column_type_fails_on_load(spark, sf001, workdir):
    # a copy of the tables with one column deliberately retyped, made for the test
    bad = f"{workdir}/bad"
    shutil.copytree(sf001, bad)
    table = pq.read_table(f"{sf001}/feedback.parquet")
    table = table.set_column(
        table.schema.get_field_index("feedback_type"), "feedback_type",
        pa.array([str(x) for x in table.column("feedback_type").to_pylist()]),
    )
    os.chmod(bad, 0o755)
    os.chmod(f"{bad}/feedback.parquet", 0o644)
    pq.write_table(table, f"{bad}/feedback.parquet")
    with pytest.raises(SchemaMismatch):
        PJ.profile_build(spark, bad, out=f"{workdir}/out")
    with pytest.raises(SchemaMismatch):
        RJ.source_table_audit(spark, bad, out=f"{workdir}/audit")


def test_text_tables_read_with_declared_types(spark, workdir):
    folder = f"{workdir}/csv"
    os.makedirs(f"{folder}/feedback")
    with open(f"{folder}/feedback/part-0.csv", "w") as f:
        # made-up rows for the test
        f.write("id,member_id,feedback_type,content,create_time\n1,7,2,late,2019-11-01 10:00:00\n")
    row = load_tables(spark, folder, fmt="csv").feedback.first()
    assert (row.id, row.member_id, row.feedback_type) == (1, 7, 2)
    with open(f"{folder}/feedback/part-1.csv", "w") as f:
        f.write("id,member_id,feedback_type,content,create_time\nx,7,2,late,2019-11-01 10:00:00\n")
    with pytest.raises(Exception):
        load_tables(spark, folder, fmt="csv").feedback.collect()


def test_export_rejects_unknown_tags_before_writing(spark, sf001, workdir):
    from crema.functions.tags import UnknownTag

    for tags in ([("shoeSize", "42", "match")], [("sex", "1", "similar")]):
        with pytest.raises(UnknownTag):
            AJ.audience_export(spark, sf001, tags=tags, out=workdir)
    assert not os.path.exists(f"{workdir}/profiles") and not os.path.exists(f"{workdir}/member.txt")
