"""Download the archives of kept catalog resources that are not stored yet.

Downloads run on executors, spread over tasks by resource id; each tries
the main URL, then the original URL, writes to a temporary name and renames
it into place only when complete, so an interrupted download is never taken
for a stored archive.  Already stored archives are skipped with an anti join.
The landing folder must be visible to every executor (a shared mount).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake import DEFAULT_RUN_DATE
from quaylake.plans import report
from quaylake.plans.snapshot import output_root
from quaylake.sources.archives import discover_feeds
from quaylake.sources.lake import Lake

FETCH_SCHEMA = T.StructType([
    T.StructField("resources_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("destfile", T.StringType()),
    T.StructField("downloaded", T.BooleanType()),
    T.StructField("stored_before", T.BooleanType()),
])


def _downloader(landing: str, timeout: float, chunk: int):
    def fetch(batches):
        import os
        import shutil
        import urllib.request
        import uuid

        for pdf in batches:
            out = []
            for rid, slug, url, original in zip(pdf["resources_id"], pdf["slug"], pdf["resources_url"],
                                                pdf["resources_original_url"]):
                folder = os.path.join(landing, rid)
                dest = os.path.join(folder, "gtfs.zip")
                if os.path.exists(dest):
                    out.append((int(rid), slug, dest, True, True))
                    continue
                done = None
                for candidate in (url, original):
                    if not isinstance(candidate, str) or not candidate:
                        continue
                    os.makedirs(folder, exist_ok=True)
                    part = f"{dest}.part-{uuid.uuid4().hex}"
                    try:
                        with urllib.request.urlopen(candidate, timeout=timeout) as src, open(part, "wb") as dst:
                            shutil.copyfileobj(src, dst, chunk)
                        os.replace(part, dest)
                        done = dest
                        break
                    except Exception:
                        if os.path.exists(part):
                            os.remove(part)
                out.append((int(rid), slug, done, done is not None, False))
            yield pd.DataFrame(out, columns=["resources_id", "slug", "destfile", "downloaded", "stored_before"])

    return fetch


def fetch_archives(catalog_rows: DataFrame, stored: DataFrame, landing: str, timeout: float = 15.0,
                   tasks: int | None = None) -> DataFrame:
    """Per kept resource: where its archive is and whether it was downloaded now.

    ``catalog_rows``: resources_id, slug, resources_url, resources_original_url.
    ``stored``: discover_feeds output (dataset_id of archives already stored).
    ``landing`` is a folder that all executors mount, so another run, or a task
    that runs again, finds there what was fetched before.  Resources without an
    id have no folder and are left out.
    """
    if re.match(r"[a-z0-9]+:", landing) and not landing.startswith("file:"):
        raise ValueError(f"archives are downloaded to a mounted folder, which {landing} is not")
    landing = "/" + landing.removeprefix("file:").lstrip("/")
    wanted = catalog_rows.where(F.col("resources_id").isNotNull()).select("resources_id", "slug", "resources_url", "resources_original_url").dropDuplicates(
        ["resources_id"]
    )
    have = stored.select(F.col("dataset_id").alias("stored_id"), F.col("path").alias("destfile"))
    key = F.col("resources_id").cast("string") == F.col("stored_id")
    already = wanted.join(have, key, "inner").select(
        "resources_id", "slug", "destfile", F.lit(True).alias("downloaded"), F.lit(True).alias("stored_before")
    )
    missing = wanted.join(have, key, "left_anti")
    spread = missing.repartition(tasks, "resources_id") if tasks else missing.repartition("resources_id")
    spread = spread.withColumn("resources_id", F.col("resources_id").cast("string"))
    fetched = spread.mapInPandas(_downloader(landing, timeout, 8192), FETCH_SCHEMA)
    return already.unionByName(fetched)


def fetch_plan(spark, lake_dir):
    """Per kept resource: whether its archive is stored, and the addresses to try for it, in order."""
    lake = Lake(spark, lake_dir)
    found = report.flat_catalog(lake.portal_listing, DEFAULT_RUN_DATE).where(F.col("resources_id").isNotNull())
    urls = F.array_compact(F.array("resources_url", "resources_original_url"))
    first = found.groupBy("resources_id").agg(F.min_by(urls, F.struct("listing_pos", "res_index")).alias("urls"))
    stored = discover_feeds(lake.archives).select(F.col("dataset_id").alias("stored_id")).distinct()
    return first.join(stored, F.col("resources_id").cast("string") == F.col("stored_id"), "left").select(
        "resources_id", F.col("stored_id").isNotNull().alias("is_stored"), "urls"
    )


def fetch_archives_job(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Fetch every kept catalog resource's archive that is not stored yet, into the run's landing folder."""
    lake = Lake(spark, lake_dir)
    landing = f"{output_root(spark, lake_dir, 'landing')}/{run_date}"
    addresses = F.struct("slug", "resources_url", "resources_original_url")
    rows = report.flat_catalog(lake.portal_listing, run_date).groupBy("resources_id").agg(
        F.min_by(addresses, F.struct("listing_pos", "res_index")).alias("first")
    ).select("resources_id", "first.*")
    return fetch_archives(rows, discover_feeds(lake.archives), landing)
