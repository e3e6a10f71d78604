"""Column expressions on hand-picked values, including dirty ones."""

import pytest
from pyspark.sql import functions as F

from quaylake.functions.codes import arrival_hour, geo_rank, mode_label, mode_rank, report_date
from quaylake.functions.text import clean_column_name, display_name, fold_accents, reduce_stop_name, trailing_word
from quaylake.operators.cleaning import normalize_agency_lang


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_reduce_stop_name(spark):
    values = ["Avenue de l'Église 2", "Gare de l'Est", "Sacré-Cœur", "RER B", "À 12", "", None,
              "gare de saint-éloi", "Boulevard  du   Chemin_Vert", "ﬁlature"]
    assert _apply(spark, reduce_stop_name, values) == [
        "av eglise", "gare est", "sacre cœur", "rer b", "à 12", "", None,
        "gare st eloi", "bd ch vert", "filature",
    ]


def test_display_name(spark):
    values = ["gare de saint-éloi", "l'église", "2eme", "  RUE   DU MOULIN ", None, ""]
    assert _apply(spark, display_name, values) == [
        "Gare De Saint-Éloi", "L'Église", "2Eme", "Rue   Du Moulin", None, "",
    ]


def test_clean_column_name(spark):
    assert _apply(spark, clean_column_name, [" Stop ID ", "Libellé (arrêt)", "***", "route_id"]) == [
        "stop_id", "libelle_arret", "col", "route_id",
    ]


def test_fold_accents(spark):
    assert _apply(spark, fold_accents, ["Église", "ﬁ²", None]) == ["Eglise", "fi2", None]


def test_arrival_hour(spark):
    assert _apply(spark, arrival_hour, ["7:05:00", "07:05:00", "31:00:00", "x", " 8:00:00", "7.0:00", None, "24"]) == [
        7, 7, 31, None, 8, None, None, 24,
    ]


def test_report_date(spark):
    assert _apply(spark, report_date, ["20261026", "20260231", "2026-10-26", " 20261026 ", "2026102"]) == [
        "26/10/2026", None, None, "26/10/2026", None,
    ]


@pytest.mark.parametrize("code,label,rank", [
    (" 3 ", "bus", 4), ("03", "non renseigné", 999), ("717", "non renseigné", 999), (None, None, 999),
    ("2", "train", 1), ("117", "train", 1), ("0", "tramway", 3), ("405", "métro", 2), ("1702", "autres", 999),
    ("", "non renseigné", 999), ("1300", "autres", 999),
])
def test_mode_label_and_rank(spark, code, label, rank):
    df = spark.createDataFrame([(code,)], "x string").select(mode_label(F.col("x")).alias("m"))
    row = df.select("m", mode_rank(F.col("m"))).first()
    assert (row[0], row[1]) == (label, rank)


def test_geo_rank(spark):
    assert _apply(spark, geo_rank, ["commune", "pays", "region", "ville", None]) == [0, 4, 3, 99, 99]


def test_trailing_word(spark):
    assert _apply(spark, trailing_word, ["7_L:1", "7_L3", "7_L:", "7_Éé"]) == ["1", "7_L3", None, "7_Éé"]


def test_normalize_agency_lang(spark):
    values = ["fr", "FR", "fr-FR", "fr-fr", "fr-FR ", " fr", "", None, "fr-fr-fr-fr"]
    assert _apply(spark, normalize_agency_lang, values) == [
        "FR", "FR", "FR", "FR", "FR ", " FR", None, None, "FR-FR-FR",
    ]
