-- First usable image of every successful captured search response, per product and attempt.
WITH ok AS (
  SELECT DISTINCT cd_produto, attempt, body
  FROM search_responses
  WHERE http_status = 200 AND cd_produto <> 0
),
parsed AS (
  SELECT cd_produto, attempt, CASE WHEN json_valid(body) AND json_type(body, '$.images') = 'ARRAY'
         THEN list_filter(
           from_json(json_extract(body, '$.images'),
                     '[{"title": "VARCHAR", "thumbnailUrl": "VARCHAR", "source": "VARCHAR", "link": "VARCHAR"}]'),
           lambda img: img.thumbnailUrl IS NOT NULL AND img.thumbnailUrl <> '')[1]
    END AS img
  FROM ok
)
SELECT cd_produto, attempt,
       img.thumbnailUrl AS nm_url_thumbnail,
       replace(img.title, '''', '') AS nm_source_title,
       replace(img.source, '''', '') AS nm_source_name,
       img.link AS nm_source_link
FROM parsed
WHERE img IS NOT NULL
