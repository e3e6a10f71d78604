"""Catalog jobs against a brute-force reading of the payloads with the json module."""

import json

import duckdb
import pytest

from conftest import as_multiset
from quaylake.plans import report

GEO = {"commune": 0, "epci": 1, "departement": 2, "region": 3, "pays": 4}


def listing_rows(lake):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT listing_pos, payload FROM read_parquet('{lake}/portal_listing.parquet')"
    ).fetchall()
    return [(pos, json.loads(payload)) for pos, payload in rows]


def kept(lake):
    out = []
    for pos, d in listing_rows(lake):
        for i, r in enumerate(d.get("resources") or []):
            if "is_available" in r and r["is_available"] is not True:
                continue
            if (r.get("format") or "").strip().upper() != "GTFS":
                continue
            out.append((pos, i, d, r))
    return out


def attributes(d):
    offers = d.get("offers") or []
    area = d.get("covered_area") or []
    return dict(
        categorie_geo=area[0].get("type") if area else None,
        is_scolaire="school" in (d.get("sub_types") or []),
        is_saisonnier="seasonal" in (d.get("sub_types") or []),
        is_agregat="agrégat_region" in (d.get("tags") or []),
        offer_ids=[o.get("identifiant_offre") for o in offers if o.get("identifiant_offre") is not None],
        offer_names=[o["nom_commercial"].strip() for o in offers if o.get("nom_commercial")],
    )


@pytest.fixture(params=["lake_dir", "odd_dir"])
def lake(request):
    return request.getfixturevalue(request.param)


def test_catalog_resources(spark, lake):
    got = report.catalog_resources(spark, lake).collect()
    want = [(p, i, d.get("id"), r.get("id"), r.get("format")) for p, i, d, r in kept(lake)]
    assert as_multiset(got) == as_multiset(want)


def test_catalog_ingest(spark, lake):
    got = report.catalog_ingest(spark, lake).collect()
    want = []
    for p, i, d, r in kept(lake):
        meta = r.get("metadata") or {}
        want.append((p, i, d.get("id"), d.get("datagouv_id"), d.get("title"), d.get("slug"), d.get("page_url"),
                     (d.get("publisher") or {}).get("name"), r.get("id"), r.get("url"), r.get("original_url"),
                     meta.get("start_date"), meta.get("end_date"), meta.get("stops_count"), "2026-10-26"))
    assert as_multiset(got) == as_multiset(want)


def test_catalog_attributes(spark, lake):
    got = report.catalog_attributes(spark, lake).collect()
    want = [(p, d.get("id"), *attributes(d).values()) for p, d in listing_rows(lake)]
    assert as_multiset(got) == as_multiset(want)


def test_catalog_duplicates(spark, lake):
    counts = {}
    for _, _, _, r in kept(lake):
        counts[r.get("id")] = counts.get(r.get("id"), 0) + 1
    want = [(k, n) for k, n in counts.items() if n > 1]
    assert as_multiset(report.catalog_duplicates(spark, lake).collect()) == as_multiset(want)


def test_match_aggregates(spark, lake):
    rows = [(p, i, r.get("id"), attributes(d)) for p, i, d, r in kept(lake)]
    aggregates = sorted((p, i, rid, a) for p, i, rid, a in rows if a["is_agregat"])
    want = []
    for p, i, rid, a in rows:
        match = None
        if not a["is_agregat"]:
            rank = GEO.get(a["categorie_geo"], 99)
            for _, _, arid, aa in aggregates:
                if GEO.get(aa["categorie_geo"], 99) >= rank and set(a["offer_ids"]) & set(aa["offer_ids"]):
                    match = arid
                    break
        want.append((p, i, rid, match))
    assert as_multiset(report.match_aggregates(spark, lake).collect()) == as_multiset(want)


def test_flatten_nested(spark, lake):
    want = []
    for p, d in listing_rows(lake):
        subs = d.get("sub_types")
        areas = d.get("covered_area")
        area_text = None if areas is None else ",".join(
            json.dumps({k: a.get(k) for k in ("type", "nom", "insee")}, ensure_ascii=False, separators=(",", ":"))
            for a in areas
        )
        want.append((p, ",".join(str(x) for x in attributes(d)["offer_ids"]),
                     None if subs is None else ",".join(subs), area_text))
    assert as_multiset(report.flatten_nested(spark, lake).collect()) == as_multiset(want)


def test_network_report_shape(spark, lake):
    df = report.network_report(spark, lake)
    assert df.columns == report.REPORT_COLUMNS
    assert df.count() == len(kept(lake))


def test_attach_status(spark, lake):
    from conftest import duckdb_rows
    from quaylake.plans.timetable_sql import FEED_STATUS_SQL

    status = {}
    for ds, result in duckdb_rows(lake, FEED_STATUS_SQL):
        if ds.isdigit():
            status.setdefault(int(ds), []).append(result)
    want = []
    for p, i, _, r in kept(lake):
        for result in status.get(r.get("id"), ["not downloaded"]):
            want.append((p, i, r.get("id"), result))
    assert as_multiset(report.attach_status(spark, lake).collect()) == as_multiset(want)


def test_catalog_with_observed(spark, lake):
    from conftest import duckdb_rows
    from quaylake.plans.timetable_sql import FEED_SUMMARY_SQL

    summary = {}
    for row in duckdb_rows(lake, FEED_SUMMARY_SQL):
        if row[1] is not None:
            summary.setdefault(row[1], []).append(row[2:])
    want = []
    for p, i, _, r in kept(lake):
        for s in summary.get(r.get("id"), [(None, None, None, None)]):
            want.append((p, i, r.get("id"), *s))
    assert as_multiset(report.catalog_with_observed(spark, lake).collect()) == as_multiset(want)
