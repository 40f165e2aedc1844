WITH changes AS (SELECT DISTINCT ON (item_id) * FROM export_movies ORDER BY line_id DESC)
SELECT coalesce(m.item_id, c.item_id) AS item_id,
       coalesce(c.title, m.title) AS title, coalesce(c.genres, m.genres) AS genres,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN coalesce(c.title, m.title) IS DISTINCT FROM m.title
              OR coalesce(c.genres, m.genres) IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM movies m FULL JOIN changes c ON m.item_id = c.item_id
