SELECT item_id, e.tag_id AS export_tag_id,
       (SELECT min(g.tag_id) FROM genome_tags g
        WHERE lower(trim(g.tag, ' ')) = lower(trim(e.tag, ' '))) AS tag_id,
       relevance
FROM export_genome e
