"""Build small timetable lakes from rows written in the test (made-up feeds)."""

from quaylake.sources.lake import TIMETABLE_COLUMNS, timetable_schema


def write_lake(spark, root: str, feeds: dict[str, dict[str, list[dict]]]) -> str:
    """``feeds``: dataset_id -> table -> rows (dicts of present columns)."""
    for table in TIMETABLE_COLUMNS:
        schema = timetable_schema(table)
        rows = []
        for dataset_id, tables in feeds.items():
            for i, row in enumerate(tables.get(table, []), start=1):
                values = dict(row, dataset_id=dataset_id)
                if table == "agency":
                    values.setdefault("row_no", i)
                rows.append(tuple(values.get(f.name) for f in schema.fields))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
    return root


def csv_rows(header: str, *lines: str) -> list[dict]:
    """Rows from CSV-like lines; an empty field is null."""
    names = header.split(",")
    out = []
    for line in lines:
        values = line.split(",")
        out.append({n: (v if v != "" else None) for n, v in zip(names, values)})
    return out
