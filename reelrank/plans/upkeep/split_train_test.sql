SELECT user_id, item_id, rating, rated_sec, if(bucket < 7, 'train', 'test') AS split_name
FROM (SELECT *, ('0x' || md5('0:' || user_id || ':' || item_id)[1:8])::BIGINT % 10 AS bucket
      FROM ratings)
