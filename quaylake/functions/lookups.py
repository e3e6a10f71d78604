"""Fixed vocabularies of the French timetable data model.

These values must stay exactly as they are for results to match the published
national tables, so they are written out plainly here and only here.
"""

# Transport mode of a GTFS ``route_type`` code (basic and extended codes).
# Each entry: label, single codes, inclusive ranges.
MODE_CODES = [
    ("train", [2], [(100, 117)]),
    ("métro", [1], [(400, 405)]),
    ("tramway", [0, 5], [(900, 906)]),
    ("bus", [3, 11, 800], [(200, 209), (700, 716)]),
    ("autres", [4, 6, 7, 12, 1000, 1100, 1200, 1400], [(1300, 1307), (1500, 1507), (1700, 1702)]),
]

# Label given to a code that is present but not in MODE_CODES.
UNKNOWN_MODE = "non renseigné"
# Label that replaces UNKNOWN_MODE nationally when it is rare.
OTHER_MODE = "autres"
# Suffix added to the label of a route whose drop-offs are all on request.
ON_DEMAND_SUFFIX = " TAD"

# Priority of a mode label when routes share a short name (smaller wins);
# any other label, including "train TAD", ranks DEFAULT_MODE_RANK.
MODE_RANK = {"train": 1, "métro": 2, "tramway": 3, "bus": 4, "bus TAD": 4}
DEFAULT_MODE_RANK = 999

# French stop words removed from stop names before comparing them
# ("est" is deliberately absent: it is a cardinal point in station names).
STOP_WORDS = [
    "à", "arrivee", "au", "aux", "ce", "dans", "de", "depart", "des", "du", "elle", "elles",
    "en", "et", "hall", "il", "ils", "je", "la", "le", "les", "mon", "ne", "nous", "ou", "par",
    "pas", "plus", "pour", "que", "qui", "rer", "sa", "se", "ses", "son", "sous", "sur",
    "terminus", "ton", "tu", "un", "une", "vous", "y",
]

# Abbreviations applied to stop-name words.
ABBREVIATIONS = {
    "saint": "st",
    "sainte": "ste",
    "route": "rte",
    "chemin": "ch",
    "boulevard": "bd",
    "avenue": "av",
}

# Geographic scope of a catalog dataset, from smallest to largest; an unknown
# scope ranks UNKNOWN_GEO_RANK.
GEO_RANK = {"commune": 0, "epci": 1, "departement": 2, "region": 3, "pays": 4}
UNKNOWN_GEO_RANK = 99

# Weekday columns of calendar.txt, Monday first.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Timetable tables of a feed, in the order they are processed and reported.
GTFS_TABLES = ["stops", "routes", "trips", "stop_times", "agency", "calendar", "calendar_dates"]
# Tables a feed must have, in the order they are named in a "missing" outcome.
REQUIRED_TABLES = ["stops", "routes", "trips", "stop_times"]
# Columns a present required table must have.
REQUIRED_COLUMNS = {
    "stops": ["stop_id"],
    "routes": ["route_id"],
    "trips": ["trip_id", "route_id"],
    "stop_times": ["trip_id", "stop_id"],
}
# Identifier columns namespaced with the feed id.
ID_COLUMNS = {
    "stops": ["stop_id", "parent_station"],
    "routes": ["route_id", "agency_id"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": ["trip_id", "stop_id"],
    "agency": ["agency_id"],
    "calendar": ["service_id"],
    "calendar_dates": ["service_id"],
}
# A frequent misspelling accepted in place of calendar.txt.
CALENDAR_ALIAS = "calendars"

# Morning peak: arrival hours counted, and the pickup/drop-off code of a
# regular stop.
PEAK_HOURS = (7, 8)
REGULAR_STOP = "0"
ON_REQUEST_STOP = "2"

# Feed outcomes.
STATUS_FAILED_EXTRACT = "failed extract"
STATUS_INVALID_SCHEMA = "invalid schema"
STATUS_NO_STOPS = "no stops"
STATUS_NO_SERVICES = "no services"
STATUS_ERROR = "processing error"
STATUS_SUCCESS = "success"
STATUS_NOT_DOWNLOADED = "not downloaded"
MISSING_PREFIX = "missing "
