"""Jobs over the landed timetable lake, one function per published output.

Each takes ``(spark, lake_dir)`` plus keyword options (the run date
defaults to the lake's snapshot date) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.codes import arrival_hour as hour_of
from quaylake.functions.codes import report_date
from quaylake.functions.text import display_name, prefix_id, reduce_stop_name, trailing_word
from quaylake.operators import calendar, cleaning, events, modes, stations, status
from quaylake.sources.lake import Lake


class RunInputs:
    """The seven timetable tables of a run and the run-date building blocks most jobs share.

    The running services, the call facts and the feed outcomes each feed
    several downstream aggregates and joins.  Inlined, every use would
    re-read and re-join the largest table (and filter inference makes the
    copies differ, so Spark could not reuse one exchange for all), so each
    is persisted once, on first use, memory first and spilling to disk.
    Lost executors recompute lost blocks from lineage.  ``release()`` frees
    them.

    ``shape`` says which tables and columns each feed has where that is known
    (see ``status.manifest_shape``); otherwise it is read off the values.
    """

    def __init__(self, tables: dict[str, DataFrame], run_date: str, shape: DataFrame | None = None):
        self.run_date = run_date
        self.shape = shape
        self.stops, self.routes, self.trips = tables["stops"], tables["routes"], tables["trips"]
        self.stop_times, self.agency = tables["stop_times"], tables["agency"]
        self.calendar, self.calendar_dates = tables["calendar"], tables["calendar_dates"]
        self._cached: dict[str, DataFrame] = {}

    @classmethod
    def from_lake(cls, lake: Lake, run_date: str) -> "RunInputs":
        return cls(lake.tables(), run_date)

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._cached:
            self._cached[name] = build().persist(StorageLevel.MEMORY_AND_DISK)
        return self._cached[name]

    def release(self) -> None:
        for df in self._cached.values():
            df.unpersist()
        self._cached.clear()

    @property
    def services(self) -> DataFrame:
        return self._keep(
            "services", lambda: calendar.active_services(self.calendar, self.calendar_dates, self.run_date)
        )

    def facts(self) -> DataFrame:
        return self._keep(
            "facts",
            lambda: events.platform_facts(self.stop_times, self.trips, self.routes, self.services, self.stops),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stops": self.stops, "routes": self.routes, "trips": self.trips, "stop_times": self.stop_times,
            "agency": self.agency, "calendar": self.calendar, "calendar_dates": self.calendar_dates,
        }

    def feed_status(self) -> DataFrame:
        def build():
            facts = self.facts()
            shape = self.shape if self.shape is not None else status.feed_shape(self.tables(), self.run_date)
            has_stops = self.stops.where(F.col("stop_id").isNotNull()).select("dataset_id")
            peak_feeds = facts.where(F.col("n_peak") > 0).select("dataset_id")
            return status.feed_status(shape, has_stops, self.services, peak_feeds, self.run_date)

        return self._keep("status", build)

    def feed_summary(self, statuses: DataFrame | None = None) -> DataFrame:
        statuses = self.feed_status() if statuses is None else statuses
        observed = calendar.observed_dates(self.calendar, self.calendar_dates)
        return status.feed_summary(statuses, self.agency, observed, self.run_date)


def _inputs(spark: SparkSession, lake_dir: str, run_date: str) -> RunInputs:
    return RunInputs.from_lake(Lake(spark, lake_dir), run_date)


def active_services(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Services running on the run date, per feed."""
    return _inputs(spark, lake_dir, run_date).services


def active_trips_routes(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Routes with at least one running trip on the run date, with the number of such trips."""
    r = _inputs(spark, lake_dir, run_date)
    return events.active_trips_routes(r.trips, r.routes, r.services)


def services_over_range(spark, lake_dir, run_date=DEFAULT_RUN_DATE, n_days=14):
    """Running services per feed and day over the two weeks starting on the run date."""
    lk = Lake(spark, lake_dir)
    return calendar.services_over_range(lk.calendar, lk.calendar_dates, run_date, n_days)


def feed_validity(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Whether the run date lies in each feed's observed service period."""
    lk = Lake(spark, lake_dir)
    return calendar.feed_validity(lk.calendar, lk.calendar_dates, run_date)


def report_dates(spark, lake_dir):
    """Observed calendar date texts rendered DD/MM/YYYY (null when not a real date)."""
    lk = Lake(spark, lake_dir)
    raw = (
        lk.calendar.select(F.explode(F.array("start_date", "end_date")).alias("raw_date"))
        .unionByName(lk.calendar_dates.select(F.col("date").alias("raw_date")))
        .where(F.col("raw_date").isNotNull())
        .distinct()
    )
    return raw.select("raw_date", report_date(F.col("raw_date")).alias("report_date"))


def arrival_hour(spark, lake_dir):
    """Hour read from each distinct arrival time text (hours past 23 kept)."""
    st = Lake(spark, lake_dir).stop_times
    times = st.where(F.col("arrival_time").isNotNull()).select("arrival_time").distinct()
    return times.select("arrival_time", hour_of(F.col("arrival_time")).alias("hour"))


def clean_keys(spark, lake_dir):
    """Rows in and rows kept after key checks and duplicate removal, per feed and table."""
    return cleaning.clean_key_counts(Lake(spark, lake_dir).tables())


def prefix_ids(spark, lake_dir):
    """Stops with feed-namespaced stop ids and parent stations."""
    return cleaning.prefix_stop_ids(Lake(spark, lake_dir).stops)


def default_stop_fields(spark, lake_dir):
    """Stop times with default pickup and drop-off types."""
    return cleaning.default_stop_fields(Lake(spark, lake_dir).stop_times)


def route_names(spark, lake_dir):
    """Routes with short and long names filled from each other."""
    out = cleaning.route_names(Lake(spark, lake_dir).routes)
    return out.select("dataset_id", "route_id", "route_short_name", "route_long_name")


def default_agency(spark, lake_dir):
    """Every feed's agency table, with placeholders and default ids."""
    lk = Lake(spark, lake_dir)
    return cleaning.default_agency(lk.agency, lk.routes)


def route_agency(spark, lake_dir):
    """Each route with its operator's id, name and language."""
    lk = Lake(spark, lake_dir)
    return cleaning.route_agency(lk.routes, lk.agency)


def normalize_agency_lang(spark, lake_dir):
    """Agency rows with normalised language codes."""
    ag = Lake(spark, lake_dir).agency
    return ag.select("dataset_id", "row_no", "agency_name",
                     cleaning.normalize_agency_lang(F.col("agency_lang")).alias("agency_lang"))


def parent_station(spark, lake_dir):
    """Each stop's station (parent, else itself; one level)."""
    return stations.parent_station(Lake(spark, lake_dir).stops)


def station_attributes(spark, lake_dir):
    """Each stop with its station's name and coordinates."""
    return stations.station_attributes(Lake(spark, lake_dir).stops)


def stations_per_feed(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Stations, stops and running routes per feed."""
    r = _inputs(spark, lake_dir, run_date)
    return stations.stations_per_feed(r.stops, events.active_trips_routes(r.trips, r.routes, r.services))


def approx_station_counts(spark, lake_dir):
    """Sketch-estimated distinct stations per feed and nationally."""
    return stations.approx_station_counts(Lake(spark, lake_dir).stops)


def cross_feed_stations(spark, lake_dir):
    """Stations of all feeds sharing a reduced name and a 1/1000-degree cell."""
    return stations.cross_feed_stations(Lake(spark, lake_dir).stops)


def reduce_stop_names(spark, lake_dir):
    """Reduced comparison key of each distinct stop name."""
    names = Lake(spark, lake_dir).stops.where(F.col("stop_name").isNotNull()).select("stop_name").distinct()
    return names.select("stop_name", reduce_stop_name(F.col("stop_name")).alias("stop_name_red"))


def display_names(spark, lake_dir):
    """Display form of each distinct stop name."""
    names = Lake(spark, lake_dir).stops.where(F.col("stop_name").isNotNull()).select("stop_name").distinct()
    return names.select("stop_name", display_name(F.col("stop_name")).alias("display_name"))


def short_ids(spark, lake_dir):
    """Short route ids: trailing word of the namespaced id, else the (filled) short name."""
    routes = Lake(spark, lake_dir).routes.where(F.col("route_id").isNotNull())
    red = F.coalesce(trailing_word(prefix_id(F.col("dataset_id"), F.col("route_id"))), modes.filled_short_name())
    return routes.select("dataset_id", "route_id", red.alias("route_id_red")).distinct()


def stop_events(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Events of the run date per platform and route."""
    return events.stop_events(_inputs(spark, lake_dir, run_date).facts())


def station_routes(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Station and route pairs served on the run date."""
    return events.station_routes(_inputs(spark, lake_dir, run_date).facts())


def on_demand_flags(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Routes whose drop-offs are all or partly on request on the run date."""
    return events.on_demand_flags(_inputs(spark, lake_dir, run_date).facts())


def peak_frequency(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Largest morning-peak call count at one platform and sequence, per station and route."""
    r = _inputs(spark, lake_dir, run_date)
    return events.peak_frequency(r.facts(), r.routes)


def calls_by_hour(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Events per feed and arrival hour on the run date."""
    r = _inputs(spark, lake_dir, run_date)
    return events.calls_by_hour(r.stop_times, r.trips, r.routes, r.services, r.stops)


def busiest_stations(spark, lake_dir, run_date=DEFAULT_RUN_DATE, top=20):
    """The 20 stations with the most morning-peak calls over their routes."""
    r = _inputs(spark, lake_dir, run_date)
    return events.busiest_stations(r.facts(), r.routes, top)


def route_modes(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Mode label and rank of each route type, ' TAD' for fully on-demand routes."""
    r = _inputs(spark, lake_dir, run_date)
    return modes.route_modes(r.routes, events.on_demand_flags(r.facts()))


def _principal(r: RunInputs) -> DataFrame:
    facts = r.facts()
    mode_table = modes.route_modes(r.routes, events.on_demand_flags(facts))
    return modes.principal_mode(events.station_routes(facts), r.routes, mode_table), facts


def principal_mode(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Station-route pairs of the best-ranked mode per line short name."""
    rows, _ = _principal(_inputs(spark, lake_dir, run_date))
    return rows.select("dataset_id", "station_id", "route_id", "route_short_name", "mode_label")


def station_names(stops: DataFrame) -> DataFrame:
    """(dataset_id, station_id, stop_name_red) of each station's own rows."""
    own = stops.where(F.col("stop_id").isNotNull()).select(
        "dataset_id", F.col("stop_id").alias("station_id"), "stop_name"
    ).distinct()
    reduced = own.select("stop_name").distinct().withColumn("stop_name_red", reduce_stop_name(F.col("stop_name")))
    return own.join(reduced, "stop_name", "left").select("dataset_id", "station_id", "stop_name_red")


def collapse_same_line(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """One route per station and line short name, preferring the highest peak count."""
    r = _inputs(spark, lake_dir, run_date)
    rows, facts = _principal(r)
    freq = events.peak_frequency(facts, r.routes)
    candidates = (
        rows.join(freq, ["dataset_id", "station_id", "route_id"], "left")
        .join(station_names(r.stops), ["dataset_id", "station_id"], "left")
        .withColumn("freq_ppm_max", F.coalesce("freq_ppm_max", F.lit(0)))
    )
    picked = modes.collapse_same_line(candidates, ["route_id", "freq_ppm_max"])
    return picked.select("dataset_id", "route_short_name", "stop_name_red", "station_id", "route_id", "freq_ppm_max")


def peak_by_mode(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Station-route pairs, stations and peak calls per mode label."""
    r = _inputs(spark, lake_dir, run_date)
    facts = r.facts()
    mode_table = modes.route_modes(r.routes, events.on_demand_flags(facts)).select(
        "dataset_id", "route_id", "mode_label"
    ).distinct()
    rows = events.peak_frequency(facts, r.routes).join(mode_table, ["dataset_id", "route_id"])
    return rows.groupBy("mode_label").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("dataset_id", "station_id").alias("n_stations"),
        F.sum("freq_ppm_max").alias("peak_calls"),
    )


def feed_status(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """One outcome per landed feed for the run date."""
    return _inputs(spark, lake_dir, run_date).feed_status()


def feed_summary(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Agency names and observed service period of each valid feed."""
    return _inputs(spark, lake_dir, run_date).feed_summary()


def run_metrics(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Number and share of feeds per outcome."""
    return status.run_metrics(_inputs(spark, lake_dir, run_date).feed_status())
