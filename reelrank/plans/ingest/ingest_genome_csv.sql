SELECT item_id, tag_id, tag, relevance FROM export_genome
