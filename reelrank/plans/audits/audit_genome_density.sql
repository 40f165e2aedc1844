SELECT item_id,
       count(tag) FILTER (relevance BETWEEN 0 AND 1) AS n_valid,
       count(tag) - n_valid AS n_invalid,
       (SELECT count(*) FROM genome_tags) - count(tag) AS n_missing,
       count(*) - count(tag) AS n_unknown,
       n_invalid = 0 AND count(tag) = (SELECT count(*) FROM genome_tags) AS is_dense
FROM genome_scores LEFT JOIN genome_tags USING (tag_id)
GROUP BY item_id
