WITH cleaned AS (
  SELECT user_id, item_id,
         trim(regexp_replace(lower(nfc_normalize(tag)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS tag
  FROM movie_tags),
counted AS (
  SELECT item_id, tag, count(DISTINCT user_id) AS n_users FROM cleaned WHERE tag <> '' GROUP BY ALL)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, tag)::INT AS position,
       tag, n_users
FROM counted
QUALIFY position <= 5
