"""quaylake: public-transport timetable (GTFS) analytics on Apache Spark.

The library turns a lake of GTFS feeds -- landed as one Parquet table per
timetable file, all feeds stacked and keyed by ``dataset_id`` -- into the
outputs a national transport-data team publishes for a run date:

* validated, namespaced and unified timetable tables,
* the deduplicated station x route table with transport mode, on-demand flags
  and morning-peak frequency, per feed and nationally,
* one processing outcome and one summary per feed,
* the network report joining the open-data portal catalog to what the feeds
  contain and to the regional aggregates that contain them.

Every step is a DataFrame transformation over all feeds at once; nothing loops
over feeds on the driver.  Sub-packages:

``functions``  column expressions (mode labels, name reduction, dates, ids)
``sources``    readers: the timetable lake, feed archives, the portal catalog
``operators``  DataFrame -> DataFrame building blocks
``plans``      whole jobs composed from operators (station x route table,
               national table, feed status, network report, dated snapshot)
``sinks``      writers with commit markers and partition overwrite
``streaming``  continuous ingest of arriving archives
"""

DEFAULT_RUN_DATE = "2026-10-26"
