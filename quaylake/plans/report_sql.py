"""SQL statements of the catalog jobs, for checking them on DuckDB.

Written over the ``portal_listing`` table registered as a view; each
constant states what the job of the same name returns for run date
2026-10-26.  Resources are unnested with their 0-based position.
"""

_LISTING = """
listing AS (SELECT DISTINCT listing_pos, payload FROM portal_listing),
res AS (
  SELECT listing_pos, payload::JSON AS d,
         unnest(from_json(payload::JSON -> '$.resources', '["JSON"]')) AS r,
         unnest(generate_series(0, CAST(json_array_length(payload::JSON -> '$.resources') AS BIGINT) - 1)) AS res_index
    FROM listing
   WHERE json_array_length(payload::JSON -> '$.resources') > 0),
kept AS (
  SELECT * FROM res
   WHERE upper(trim(r ->> '$.format', ' \t\n\r')) = 'GTFS'
     AND (NOT json_exists(r, '$.is_available') OR (r ->> '$.is_available') = 'true'))"""

_ATTRIBUTES = """
SELECT listing_pos, d ->> '$.id' AS dataset_id,
       CASE WHEN json_array_length(d -> '$.covered_area') > 0 THEN d ->> '$.covered_area[0].type' END
         AS categorie_geo,
       coalesce(list_contains(from_json(d -> '$.sub_types', '["VARCHAR"]'), 'school'), false) AS is_scolaire,
       coalesce(list_contains(from_json(d -> '$.sub_types', '["VARCHAR"]'), 'seasonal'), false) AS is_saisonnier,
       coalesce(list_contains(from_json(d -> '$.tags', '["VARCHAR"]'), 'agrégat_region'), false) AS is_agregat,
       coalesce(list_filter(list_transform(from_json(d -> '$.offers', '[{"identifiant_offre": "BIGINT"}]'),
                                           lambda o: o.identifiant_offre), lambda i: i IS NOT NULL), [])
         AS offer_ids,
       coalesce(list_transform(list_filter(list_transform(
                  from_json(d -> '$.offers', '[{"nom_commercial": "VARCHAR"}]'), lambda o: o.nom_commercial),
                  lambda n: n IS NOT NULL AND n <> ''), lambda n: trim(n, ' \t\n\r')), []) AS offer_names
  FROM (SELECT listing_pos, payload::JSON AS d FROM (SELECT DISTINCT listing_pos, payload FROM portal_listing))"""

CATALOG_RESOURCES_SQL = f"""WITH {_LISTING}
SELECT listing_pos, CAST(res_index AS INTEGER) AS res_index, d ->> '$.id' AS dataset_id,
       CAST(r ->> '$.id' AS BIGINT) AS resources_id, r ->> '$.format' AS format
  FROM kept"""

CATALOG_DUPLICATES_SQL = f"""WITH {_LISTING}
SELECT CAST(r ->> '$.id' AS BIGINT) AS resources_id, count(*) AS n_rows FROM kept GROUP BY 1 HAVING count(*) > 1"""

CATALOG_ATTRIBUTES_SQL = _ATTRIBUTES

MATCH_AGGREGATES_SQL = f"""WITH {_LISTING},
attrs AS ({_ATTRIBUTES}),
rows AS (
  SELECT DISTINCT k.listing_pos, k.res_index, CAST(k.r ->> '$.id' AS BIGINT) AS resources_id, a.is_agregat,
         a.offer_ids,
         CASE a.categorie_geo WHEN 'commune' THEN 0 WHEN 'epci' THEN 1 WHEN 'departement' THEN 2
              WHEN 'region' THEN 3 WHEN 'pays' THEN 4 ELSE 99 END AS geo_rank
    FROM kept k JOIN attrs a ON a.listing_pos = k.listing_pos AND a.dataset_id IS NOT DISTINCT FROM (k.d ->> '$.id'))
SELECT l.listing_pos, CAST(l.res_index AS INTEGER) AS res_index, l.resources_id,
       CASE WHEN NOT l.is_agregat THEN (
         SELECT g.resources_id FROM rows g
          WHERE g.is_agregat AND g.geo_rank >= l.geo_rank AND len(list_intersect(g.offer_ids, l.offer_ids)) > 0
          ORDER BY g.listing_pos, g.res_index, g.resources_id LIMIT 1) END AS agregat_resources_id
  FROM rows l"""

FLATTEN_NESTED_SQL = """
SELECT listing_pos,
       array_to_string(coalesce(list_filter(list_transform(
         from_json(d -> '$.offers', '[{"identifiant_offre": "BIGINT"}]'), lambda o: o.identifiant_offre),
         lambda i: i IS NOT NULL), []), ',') AS offer_ids,
       array_to_string(from_json(d -> '$.sub_types', '["VARCHAR"]'), ',') AS sub_types,
       array_to_string(list_transform(from_json(d -> '$.covered_area', '["JSON"]'),
         lambda a: json_object('type', a ->> '$.type', 'nom', a ->> '$.nom', 'insee', a ->> '$.insee')::VARCHAR),
         ',') AS covered_area
  FROM (SELECT listing_pos, payload::JSON AS d FROM (SELECT DISTINCT listing_pos, payload FROM portal_listing))"""

CATALOG_SQL = {
    "catalog_resources": CATALOG_RESOURCES_SQL,
    "catalog_duplicates": CATALOG_DUPLICATES_SQL,
    "catalog_attributes": CATALOG_ATTRIBUTES_SQL,
    "match_aggregates": MATCH_AGGREGATES_SQL,
    "flatten_nested": FLATTEN_NESTED_SQL,
}
