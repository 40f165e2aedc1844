WITH RECURSIVE
plain AS (
  SELECT item_id, trim(regexp_replace(lower(nfc_normalize(title)), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS text
  FROM movies),
named AS (
  SELECT item_id, text[-5:-2] AS year,
         regexp_replace(trim(left(text, -6), ' '), '(?s)^(.*), (the|an?)$', '\2 \1') AS name
  FROM plain WHERE regexp_matches(text, '\([0-9]{4}\)$')),
matches AS (
  SELECT a.item_id AS one, b.item_id AS other
  FROM named a JOIN named b ON a.year = b.year AND a.item_id != b.item_id
  WHERE length(a.name) - length(b.name) IN (0, 1) AND (a.name = b.name OR list_bool_or([
    left(a.name, i - 1) || substr(a.name, i + 1) IN (b.name, left(b.name, i - 1) || substr(b.name, i + 1))
    FOR i IN range(1, length(a.name) + 1)]))),
links AS (FROM matches UNION SELECT other, one FROM matches),
reached(item_id, found) AS (
  SELECT one, one FROM links
  UNION
  SELECT item_id, other FROM reached JOIN links ON found = one)
SELECT item_id, title, group_id, coalesce(movie_stats.n_ratings, 0) AS n_ratings,
       (sum(coalesce(movie_stats.n_ratings, 0)) OVER (PARTITION BY group_id))::BIGINT AS n_group_ratings
FROM (SELECT item_id, min(found) AS group_id FROM reached GROUP BY item_id)
JOIN movies USING (item_id) LEFT JOIN movie_stats USING (item_id)
