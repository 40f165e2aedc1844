SELECT user_id, item_id, rating, rated_sec,
       CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'validation' ELSE 'test' END
         AS split_name
FROM (SELECT *, ('0x' || md5('0:' || user_id || ':' || item_id)[1:8])::BIGINT % 10 AS bucket
      FROM ratings)
