"""SQL statements of the timetable-lake jobs, for checking them on DuckDB.

Each constant states, in plain SQL over the lake tables registered as views
under their own names, what the job of the same name returns for the run
date 2026-10-26 (a Monday).  They are brute force on purpose (whole-row
DISTINCT, correlated EXISTS, windows over everything): a second, independent
statement of the result, not an execution plan.
"""

RUN_DAY = "20261026"

_SERVICES = f"""
svc AS (
  SELECT DISTINCT a.dataset_id, a.service_id FROM (
    SELECT dataset_id, service_id FROM calendar
     WHERE start_date <= '{RUN_DAY}' AND end_date >= '{RUN_DAY}' AND monday = '1' AND service_id IS NOT NULL
    UNION ALL
    SELECT dataset_id, service_id FROM calendar_dates
     WHERE date = '{RUN_DAY}' AND exception_type = '1' AND service_id IS NOT NULL) a
  WHERE NOT EXISTS (SELECT 1 FROM calendar_dates r
                     WHERE r.dataset_id = a.dataset_id AND r.service_id = a.service_id
                       AND r.date = '{RUN_DAY}' AND r.exception_type = '2'))"""

_HOUR = ("CASE WHEN regexp_matches(trim(split_part({t}, ':', 1)), '^[+-]?[0-9]+$') "
         "THEN TRY_CAST(trim(split_part({t}, ':', 1)) AS INTEGER) END")

#: Seconds after midnight of a clock text, which ``format`` puts in for ``time``.
CLOCK_SECONDS = ("CASE WHEN regexp_full_match({time}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') THEN split_part({time}, ':', 1)::BIGINT * 3600 "
                 "+ split_part({time}, ':', 2)::BIGINT * 60 + split_part({time}, ':', 3)::BIGINT END")

_EVENTS = _SERVICES + f""",
e AS (SELECT DISTINCT dataset_id, trip_id, stop_id, stop_sequence, arrival_time, pickup_type, drop_off_type
        FROM stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL),
t AS (SELECT DISTINCT tr.dataset_id, tr.trip_id, tr.route_id
        FROM trips tr JOIN svc USING (dataset_id, service_id)),
r AS (SELECT DISTINCT dataset_id, route_id FROM routes WHERE route_id IS NOT NULL),
ev AS (
  SELECT e.*, t.route_id, {_HOUR.format(t='e.arrival_time')} AS hour,
         CASE WHEN s.parent_station IS NOT NULL AND s.parent_station <> '' THEN s.parent_station
              ELSE s.stop_id END AS station_id
    FROM e JOIN (SELECT DISTINCT * FROM stops) s ON s.dataset_id = e.dataset_id AND s.stop_id = e.stop_id
           JOIN t ON t.dataset_id = e.dataset_id AND t.trip_id = e.trip_id
           JOIN r ON r.dataset_id = t.dataset_id AND r.route_id = t.route_id),
sr AS (SELECT DISTINCT dataset_id, station_id, route_id FROM ev),
flags AS (
  SELECT dataset_id, route_id,
         bool_and(coalesce(drop_off_type, '0') = '2') AS ligne_ad,
         bool_or(coalesce(drop_off_type, '0') = '2') AND NOT bool_and(coalesce(drop_off_type, '0') = '2')
           AS ligne_ad_partiel
    FROM ev GROUP BY ALL),
pk AS (
  SELECT ev.dataset_id, ev.stop_id, ev.station_id, ev.route_id, rt.route_type, ev.stop_sequence, count(*) AS n
    FROM ev JOIN (SELECT DISTINCT dataset_id, route_id, route_type FROM routes WHERE route_type IS NOT NULL) rt
      ON rt.dataset_id = ev.dataset_id AND rt.route_id = ev.route_id
   WHERE ev.hour IN (7, 8)
     AND (coalesce(ev.pickup_type, '0') = '0' OR coalesce(ev.drop_off_type, '0') = '0')
   GROUP BY ALL),
freq AS (
  SELECT sr.dataset_id, sr.station_id, sr.route_id, coalesce(max(pk.n), 0)::BIGINT AS freq_ppm_max
    FROM sr LEFT JOIN pk USING (dataset_id, station_id, route_id) GROUP BY ALL)"""

_CODE = "trim(route_type)"
_NUM = f"CASE WHEN regexp_matches({_CODE}, '^(0|[1-9][0-9]{{0,8}})$') THEN CAST({_CODE} AS INTEGER) END"
_LABEL = f"""CASE WHEN route_type IS NULL THEN NULL
  WHEN {_NUM} IN (2) OR {_NUM} BETWEEN 100 AND 117 THEN 'train'
  WHEN {_NUM} IN (1) OR {_NUM} BETWEEN 400 AND 405 THEN 'métro'
  WHEN {_NUM} IN (0, 5) OR {_NUM} BETWEEN 900 AND 906 THEN 'tramway'
  WHEN {_NUM} IN (3, 11, 800) OR {_NUM} BETWEEN 200 AND 209 OR {_NUM} BETWEEN 700 AND 716 THEN 'bus'
  WHEN {_NUM} IN (4, 6, 7, 12, 1000, 1100, 1200, 1400) OR {_NUM} BETWEEN 1300 AND 1307
       OR {_NUM} BETWEEN 1500 AND 1507 OR {_NUM} BETWEEN 1700 AND 1702 THEN 'autres'
  ELSE 'non renseigné' END"""

_MODES = _EVENTS + f""",
modes AS (
  SELECT m.*, CASE m.mode_label WHEN 'train' THEN 1 WHEN 'métro' THEN 2 WHEN 'tramway' THEN 3
                WHEN 'bus' THEN 4 WHEN 'bus TAD' THEN 4 ELSE 999 END AS mode_rank
    FROM (SELECT rt.dataset_id, rt.route_id, rt.route_type,
                 CASE WHEN coalesce(f.ligne_ad, false) THEN ({_LABEL}) || ' TAD' ELSE ({_LABEL}) END AS mode_label
            FROM (SELECT DISTINCT dataset_id, route_id, route_type FROM routes WHERE route_id IS NOT NULL) rt
            LEFT JOIN flags f USING (dataset_id, route_id)) m),
principal AS (
  SELECT * FROM (
    SELECT sr.dataset_id, sr.station_id, sr.route_id, rn.route_short_name, m.mode_label, m.mode_rank,
           min(m.mode_rank) OVER (PARTITION BY sr.dataset_id, rn.route_short_name) AS best
      FROM sr
      JOIN (SELECT DISTINCT dataset_id, route_id, route_type,
                   CASE WHEN route_short_name IS NULL OR route_short_name = '' THEN route_long_name
                        ELSE route_short_name END AS route_short_name
              FROM routes WHERE route_id IS NOT NULL) rn USING (dataset_id, route_id)
      JOIN modes m ON m.dataset_id = rn.dataset_id AND m.route_id = rn.route_id
                  AND m.route_type IS NOT DISTINCT FROM rn.route_type
     WHERE rn.route_short_name IS NOT NULL) x
  WHERE mode_rank = best)"""


def reduced_name(col: str) -> str:
    words = ("list_transform(list_filter(string_split(trim(regexp_replace(lower(strip_accents({c})), "
             "'[^\\p{{L}}]+', ' ', 'g')), ' '), lambda w: length(w) > 1 AND NOT list_contains(["
             "'à','arrivee','au','aux','ce','dans','de','depart','des','du','elle','elles','en','et','hall',"
             "'il','ils','je','la','le','les','mon','ne','nous','ou','par','pas','plus','pour','que','qui',"
             "'rer','sa','se','ses','son','sous','sur','terminus','ton','tu','un','une','vous','y'], w)), "
             "lambda w: CASE w WHEN 'saint' THEN 'st' WHEN 'sainte' THEN 'ste' WHEN 'route' THEN 'rte' "
             "WHEN 'chemin' THEN 'ch' WHEN 'boulevard' THEN 'bd' WHEN 'avenue' THEN 'av' ELSE w END)").format(c=col)
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN '' "
            f"WHEN len({words}) = 0 THEN lower({col}) ELSE array_to_string({words}, ' ') END")


ACTIVE_SERVICES_SQL = f"WITH {_SERVICES} SELECT dataset_id, service_id FROM svc"

_ACTIVE_TRIPS_ROUTES = """
SELECT r.dataset_id, r.route_id, count(DISTINCT t.trip_id) AS n_active_trips
  FROM (SELECT DISTINCT dataset_id, route_id FROM routes WHERE route_id IS NOT NULL) r
  JOIN trips t ON t.dataset_id = r.dataset_id AND t.route_id = r.route_id
  JOIN svc s ON s.dataset_id = t.dataset_id AND s.service_id = t.service_id
 GROUP BY ALL"""

ACTIVE_TRIPS_ROUTES_SQL = f"WITH {_SERVICES} {_ACTIVE_TRIPS_ROUTES}"

ARRIVAL_HOUR_SQL = f"""SELECT arrival_time, {_HOUR.format(t='arrival_time')} AS hour
  FROM (SELECT DISTINCT arrival_time FROM stop_times WHERE arrival_time IS NOT NULL)"""

STOP_EVENTS_SQL = f"WITH {_EVENTS} SELECT dataset_id, stop_id, route_id, count(*) AS n_events FROM ev GROUP BY ALL"

STATION_ROUTES_SQL = f"WITH {_EVENTS} SELECT dataset_id, station_id, route_id FROM sr"

ON_DEMAND_FLAGS_SQL = f"WITH {_EVENTS} SELECT dataset_id, route_id, ligne_ad, ligne_ad_partiel FROM flags"

PEAK_FREQUENCY_SQL = f"WITH {_EVENTS} SELECT dataset_id, station_id, route_id, freq_ppm_max FROM freq"

CALLS_BY_HOUR_SQL = f"WITH {_EVENTS} SELECT dataset_id, hour, count(*) AS n_events FROM ev GROUP BY ALL"

BUSIEST_STATIONS_SQL = f"""WITH {_EVENTS}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY peak_calls DESC, dataset_id, station_id) AS INTEGER) AS rank,
         dataset_id, station_id, peak_calls, n_routes
    FROM (SELECT dataset_id, station_id, sum(freq_ppm_max)::BIGINT AS peak_calls, count(*) AS n_routes
            FROM freq GROUP BY ALL))
 WHERE rank <= 20"""

ROUTE_MODES_SQL = f"WITH {_MODES} SELECT dataset_id, route_id, route_type, mode_label, mode_rank FROM modes"

PRINCIPAL_MODE_SQL = f"""WITH {_MODES}
SELECT dataset_id, station_id, route_id, route_short_name, mode_label FROM principal"""

COLLAPSE_SAME_LINE_SQL = f"""WITH {_MODES},
names AS (SELECT DISTINCT dataset_id, stop_id AS station_id, {reduced_name('stop_name')} AS stop_name_red
            FROM stops WHERE stop_id IS NOT NULL),
cand AS (SELECT p.dataset_id, p.route_short_name, n.stop_name_red, p.station_id, p.route_id, f.freq_ppm_max
           FROM principal p JOIN freq f USING (dataset_id, station_id, route_id)
           LEFT JOIN names n USING (dataset_id, station_id))
SELECT dataset_id, route_short_name, stop_name_red, station_id, route_id, freq_ppm_max FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, route_short_name, stop_name_red, station_id
                               ORDER BY freq_ppm_max DESC, route_id) AS k FROM cand)
 WHERE k = 1"""

PEAK_BY_MODE_SQL = f"""WITH {_MODES},
rows AS (SELECT f.*, m.mode_label FROM freq f
           JOIN (SELECT DISTINCT dataset_id, route_id, mode_label FROM modes) m USING (dataset_id, route_id))
SELECT mode_label, count(*) AS n_pairs, count(DISTINCT (dataset_id, station_id)) AS n_stations,
       sum(freq_ppm_max)::BIGINT AS peak_calls
  FROM rows GROUP BY ALL"""

REDUCE_STOP_NAMES_SQL = f"""SELECT stop_name, {reduced_name('stop_name')} AS stop_name_red
  FROM (SELECT DISTINCT stop_name FROM stops WHERE stop_name IS NOT NULL)"""

PARENT_STATION_SQL = """SELECT DISTINCT dataset_id, stop_id,
       CASE WHEN parent_station IS NOT NULL AND parent_station <> '' THEN parent_station ELSE stop_id END AS station_id
  FROM stops WHERE stop_id IS NOT NULL"""

STATION_ATTRIBUTES_SQL = f"""SELECT DISTINCT p.dataset_id, p.stop_id, p.station_id, s.stop_name AS station_name,
       s.stop_lat AS station_lat, s.stop_lon AS station_lon
  FROM ({PARENT_STATION_SQL}) p
  LEFT JOIN stops s ON s.dataset_id = p.dataset_id AND s.stop_id = p.station_id"""

STATIONS_PER_FEED_SQL = f"""WITH {_SERVICES},
atr AS ({_ACTIVE_TRIPS_ROUTES}),
p AS ({PARENT_STATION_SQL})
SELECT f.dataset_id,
       (SELECT count(DISTINCT station_id) FROM p WHERE p.dataset_id = f.dataset_id) AS n_stations,
       (SELECT count(DISTINCT stop_id) FROM p WHERE p.dataset_id = f.dataset_id) AS n_stops,
       (SELECT count(*) FROM atr WHERE atr.dataset_id = f.dataset_id) AS n_active_routes
  FROM (SELECT DISTINCT dataset_id FROM stops) f"""

CROSS_FEED_STATIONS_SQL = f"""WITH st AS (
  SELECT dataset_id, stop_id, {reduced_name('stop_name')} AS stop_name_red,
         TRY_CAST(trim(stop_lat) AS DOUBLE) AS lat, TRY_CAST(trim(stop_lon) AS DOUBLE) AS lon
    FROM stops
   WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL AND (parent_station IS NULL OR parent_station = ''))
SELECT stop_name_red, CAST(round_even(lat * 1000, 0) AS BIGINT) AS lat_cell,
       CAST(round_even(lon * 1000, 0) AS BIGINT) AS lon_cell,
       count(DISTINCT dataset_id) AS n_feeds, count(DISTINCT (dataset_id, stop_id)) AS n_stations
  FROM st WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""

CLEAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT i.dataset_id, '{t}' AS table_name, i.n AS rows_in, coalesce(k.n, 0) AS rows_kept
  FROM (SELECT dataset_id, count(*) AS n FROM {t} GROUP BY 1) i
  LEFT JOIN (SELECT dataset_id, count(*) AS n FROM (SELECT DISTINCT * FROM {t} WHERE {cond}) GROUP BY 1) k
    USING (dataset_id)"""
    for t, cond in [("stops", "stop_id IS NOT NULL"), ("routes", "route_id IS NOT NULL"),
                    ("trips", "trip_id IS NOT NULL OR route_id IS NOT NULL"), ("stop_times", "trip_id IS NOT NULL")]
)

PREFIX_IDS_SQL = """SELECT dataset_id, dataset_id || '_' || stop_id AS stop_id,
       CASE WHEN parent_station IS NOT NULL AND parent_station <> '' THEN dataset_id || '_' || parent_station
            ELSE parent_station END AS parent_station, stop_name
  FROM stops"""

DEFAULT_STOP_FIELDS_SQL = """SELECT dataset_id, trip_id, stop_id, stop_sequence,
       coalesce(pickup_type, '0') AS pickup_type, coalesce(drop_off_type, '0') AS drop_off_type
  FROM stop_times WHERE trip_id IS NOT NULL"""

ROUTE_NAMES_SQL = """SELECT r.dataset_id, r.route_id,
       CASE WHEN route_short_name IS NULL OR route_short_name = '' THEN route_long_name ELSE route_short_name END
         AS route_short_name,
       CASE WHEN p.has_long THEN route_long_name ELSE route_short_name END AS route_long_name
  FROM routes r JOIN (SELECT dataset_id, bool_or(route_long_name IS NOT NULL) AS has_long FROM routes GROUP BY 1) p
    USING (dataset_id)
 WHERE r.route_id IS NOT NULL"""

DEFAULT_AGENCY_SQL = """SELECT a.dataset_id, CASE WHEN p.has_id THEN a.agency_id ELSE '' END AS agency_id,
       a.agency_name, a.agency_lang, a.row_no
  FROM agency a JOIN (SELECT dataset_id, bool_or(agency_id IS NOT NULL) AS has_id FROM agency GROUP BY 1) p
    USING (dataset_id)
 WHERE a.dataset_id IN (SELECT dataset_id FROM routes)
UNION ALL
SELECT DISTINCT dataset_id, '', NULL, NULL, CAST(NULL AS BIGINT) FROM routes
 WHERE dataset_id NOT IN (SELECT dataset_id FROM agency)"""

ROUTE_AGENCY_SQL = f"""WITH ag AS ({DEFAULT_AGENCY_SQL}),
first AS (SELECT dataset_id, arg_min(agency_id, coalesce(row_no, 0)) AS agency_id FROM ag GROUP BY 1),
rp AS (SELECT dataset_id, bool_or(agency_id IS NOT NULL) AS has_id FROM routes GROUP BY 1),
ra AS (SELECT r.dataset_id, r.route_id, CASE WHEN rp.has_id THEN r.agency_id ELSE first.agency_id END AS agency_id
         FROM routes r JOIN rp USING (dataset_id) LEFT JOIN first USING (dataset_id)
        WHERE r.route_id IS NOT NULL)
SELECT ra.dataset_id, ra.route_id, ra.agency_id, ag.agency_name, ag.agency_lang
  FROM ra LEFT JOIN ag ON ag.dataset_id = ra.dataset_id AND ag.agency_id = ra.agency_id"""

NORMALIZE_AGENCY_LANG_SQL = """SELECT dataset_id, row_no, agency_name,
       CASE WHEN upper(agency_lang) = '' THEN NULL
            ELSE regexp_replace(upper(agency_lang), 'FR-FR', 'FR') END AS agency_lang
  FROM agency"""

SHORT_IDS_SQL = """SELECT DISTINCT dataset_id, route_id,
       coalesce(nullif(regexp_extract(dataset_id || '_' || route_id, '([\\p{L}\\p{N}_]+)$', 1), ''),
                CASE WHEN route_short_name IS NULL OR route_short_name = '' THEN route_long_name
                     ELSE route_short_name END) AS route_id_red
  FROM routes WHERE route_id IS NOT NULL"""

REPORT_DATES_SQL = """SELECT raw_date,
       CASE WHEN regexp_matches(trim(raw_date), '^[0-9]{8}$')
            THEN strftime(try_strptime(trim(raw_date), '%Y%m%d'), '%d/%m/%Y') END AS report_date
  FROM (SELECT start_date AS raw_date FROM calendar UNION SELECT end_date FROM calendar
        UNION SELECT date FROM calendar_dates)
 WHERE raw_date IS NOT NULL"""

_OBSERVED = """SELECT dataset_id, min(d) AS dmin, max(d) AS dmax FROM (
    SELECT dataset_id, start_date AS d FROM calendar UNION ALL SELECT dataset_id, end_date FROM calendar
    UNION ALL SELECT dataset_id, date FROM calendar_dates) GROUP BY 1"""

FEED_VALIDITY_SQL = f"""SELECT dataset_id, dmin, dmax,
       coalesce(dmin <= '{RUN_DAY}' AND dmax >= '{RUN_DAY}', false) AS service_dates_valid
  FROM ({_OBSERVED})"""

SERVICES_OVER_RANGE_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS service_date, strftime(d, '%Y%m%d') AS day, isodow(d) AS dow
    FROM generate_series(DATE '2026-10-26', DATE '2026-11-08', INTERVAL 1 DAY) g(d)),
weekly AS (
  SELECT c.dataset_id, c.service_id, days.service_date, days.day FROM calendar c JOIN days
      ON c.start_date <= days.day AND c.end_date >= days.day
   WHERE c.service_id IS NOT NULL
     AND [c.monday, c.tuesday, c.wednesday, c.thursday, c.friday, c.saturday, c.sunday][days.dow] = '1'),
added AS (
  SELECT cd.dataset_id, cd.service_id, days.service_date, days.day FROM calendar_dates cd JOIN days
      ON cd.date = days.day WHERE cd.exception_type = '1' AND cd.service_id IS NOT NULL),
run AS (
  SELECT * FROM (SELECT * FROM weekly UNION ALL SELECT * FROM added) a
   WHERE NOT EXISTS (SELECT 1 FROM calendar_dates r WHERE r.dataset_id = a.dataset_id
                       AND r.service_id = a.service_id AND r.date = a.day AND r.exception_type = '2'))
SELECT dataset_id, service_date, count(DISTINCT service_id) AS n_services FROM run GROUP BY ALL"""

_PRESENCE = {
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "routes": ["route_id", "route_short_name", "route_long_name", "route_type"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence"],
    "calendar": ["service_id", "start_date", "end_date", "monday"],
    "calendar_dates": ["service_id", "date", "exception_type"],
}


def _presence_cte(table: str, cols: list[str]) -> str:
    flags = ", ".join(f"bool_or({c} IS NOT NULL) AS {table}_{c}" for c in cols)
    return f"p_{table} AS (SELECT dataset_id, count(*) AS {table}_rows, {flags} FROM {table} GROUP BY 1)"


FEED_STATUS_SQL = f"""WITH {_EVENTS},
feeds AS (SELECT dataset_id FROM stops UNION SELECT dataset_id FROM routes UNION SELECT dataset_id FROM trips
          UNION SELECT dataset_id FROM stop_times UNION SELECT dataset_id FROM agency
          UNION SELECT dataset_id FROM calendar UNION SELECT dataset_id FROM calendar_dates),
{", ".join(_presence_cte(t, c) for t, c in _PRESENCE.items())},
today AS (SELECT dataset_id, count(*) AS n FROM calendar_dates WHERE date = '{RUN_DAY}' GROUP BY 1),
peakfeeds AS (SELECT DISTINCT dataset_id FROM ev WHERE hour IN (7, 8)
                AND (coalesce(pickup_type, '0') = '0' OR coalesce(drop_off_type, '0') = '0')),
x AS (
  SELECT f.dataset_id, p_stops.*, p_routes.*, p_trips.*, p_stop_times.*, p_calendar.*, p_calendar_dates.*,
         coalesce(today.n, 0) AS today_n,
         EXISTS (SELECT 1 FROM stops s WHERE s.dataset_id = f.dataset_id AND s.stop_id IS NOT NULL) AS stops_ok,
         EXISTS (SELECT 1 FROM svc WHERE svc.dataset_id = f.dataset_id) AS services_ok,
         EXISTS (SELECT 1 FROM peakfeeds pf WHERE pf.dataset_id = f.dataset_id) AS has_peak
    FROM feeds f
    LEFT JOIN p_stops USING (dataset_id) LEFT JOIN p_routes USING (dataset_id) LEFT JOIN p_trips USING (dataset_id)
    LEFT JOIN p_stop_times USING (dataset_id) LEFT JOIN p_calendar USING (dataset_id)
    LEFT JOIN p_calendar_dates USING (dataset_id) LEFT JOIN today USING (dataset_id)),
y AS (
  SELECT dataset_id,
         array_to_string(list_filter([CASE WHEN coalesce(stops_rows, 0) = 0 THEN 'stops' END,
                                      CASE WHEN coalesce(routes_rows, 0) = 0 THEN 'routes' END,
                                      CASE WHEN coalesce(trips_rows, 0) = 0 THEN 'trips' END,
                                      CASE WHEN coalesce(stop_times_rows, 0) = 0 THEN 'stop_times' END],
                                     lambda v: v IS NOT NULL), ',') AS missing,
         NOT (coalesce(stops_stop_id, false) AND coalesce(routes_route_id, false) AND coalesce(trips_trip_id, false)
              AND coalesce(trips_route_id, false) AND coalesce(stop_times_trip_id, false)
              AND coalesce(stop_times_stop_id, false)) AS bad_schema,
         stops_ok, services_ok,
         (coalesce(calendar_rows, 0) > 0 AND coalesce(calendar_monday, false)
            AND NOT (coalesce(calendar_start_date, false) AND coalesce(calendar_end_date, false)
                     AND coalesce(calendar_service_id, false)))
         OR (coalesce(calendar_dates_rows, 0) > 0
             AND (NOT coalesce(calendar_dates_date, false)
                  OR (today_n > 0 AND NOT (coalesce(calendar_dates_exception_type, false)
                                           AND coalesce(calendar_dates_service_id, false))))) AS early_error,
         NOT coalesce(trips_service_id, false)
         OR NOT (coalesce(routes_route_short_name, false) OR coalesce(routes_route_long_name, false))
         OR NOT coalesce(stops_stop_name, false) OR NOT coalesce(stops_stop_lat, false)
         OR NOT coalesce(stops_stop_lon, false) OR NOT coalesce(routes_route_type, false)
         OR (NOT coalesce(stop_times_stop_sequence, false) AND has_peak) AS late_error
    FROM x)
SELECT dataset_id,
       CASE WHEN missing <> '' THEN 'missing ' || missing
            WHEN bad_schema THEN 'invalid schema'
            WHEN NOT stops_ok THEN 'no stops'
            WHEN early_error THEN 'processing error'
            WHEN NOT services_ok THEN 'no services'
            WHEN late_error THEN 'processing error'
            ELSE 'success' END AS result
  FROM y"""

FEED_SUMMARY_SQL = f"""WITH st AS ({FEED_STATUS_SQL}),
names AS (SELECT dataset_id, string_agg(DISTINCT agency_name, ', ' ORDER BY agency_name) AS agency_name
            FROM agency WHERE agency_name IS NOT NULL GROUP BY 1),
obs AS ({_OBSERVED})
SELECT st.dataset_id,
       CASE WHEN regexp_matches(st.dataset_id, '^[0-9]+$') THEN TRY_CAST(st.dataset_id AS BIGINT) END AS resources_id,
       names.agency_name, obs.dmin AS date_min_observed, obs.dmax AS date_max_observed,
       coalesce(NOT (obs.dmin <= '{RUN_DAY}' AND obs.dmax >= '{RUN_DAY}'), true) AS hors_periode
  FROM st LEFT JOIN names USING (dataset_id) LEFT JOIN obs USING (dataset_id)
 WHERE NOT (st.result LIKE 'missing %' OR st.result = 'invalid schema')"""

RUN_METRICS_SQL = f"""WITH st AS ({FEED_STATUS_SQL})
SELECT result, count(*) AS n_feeds, count(*) / (SELECT count(*) FROM st)::DOUBLE AS share FROM st GROUP BY 1"""

TIMETABLE_SQL = {
    "active_services": ACTIVE_SERVICES_SQL,
    "active_trips_routes": ACTIVE_TRIPS_ROUTES_SQL,
    "arrival_hour": ARRIVAL_HOUR_SQL,
    "stop_events": STOP_EVENTS_SQL,
    "station_routes": STATION_ROUTES_SQL,
    "on_demand_flags": ON_DEMAND_FLAGS_SQL,
    "peak_frequency": PEAK_FREQUENCY_SQL,
    "calls_by_hour": CALLS_BY_HOUR_SQL,
    "busiest_stations": BUSIEST_STATIONS_SQL,
    "route_modes": ROUTE_MODES_SQL,
    "principal_mode": PRINCIPAL_MODE_SQL,
    "collapse_same_line": COLLAPSE_SAME_LINE_SQL,
    "peak_by_mode": PEAK_BY_MODE_SQL,
    "reduce_stop_names": REDUCE_STOP_NAMES_SQL,
    "parent_station": PARENT_STATION_SQL,
    "station_attributes": STATION_ATTRIBUTES_SQL,
    "stations_per_feed": STATIONS_PER_FEED_SQL,
    "cross_feed_stations": CROSS_FEED_STATIONS_SQL,
    "clean_keys": CLEAN_KEYS_SQL,
    "prefix_ids": PREFIX_IDS_SQL,
    "default_stop_fields": DEFAULT_STOP_FIELDS_SQL,
    "route_names": ROUTE_NAMES_SQL,
    "default_agency": DEFAULT_AGENCY_SQL,
    "route_agency": ROUTE_AGENCY_SQL,
    "normalize_agency_lang": NORMALIZE_AGENCY_LANG_SQL,
    "short_ids": SHORT_IDS_SQL,
    "report_dates": REPORT_DATES_SQL,
    "feed_validity": FEED_VALIDITY_SQL,
    "services_over_range": SERVICES_OVER_RANGE_SQL,
    "feed_status": FEED_STATUS_SQL,
    "feed_summary": FEED_SUMMARY_SQL,
    "run_metrics": RUN_METRICS_SQL,
}
