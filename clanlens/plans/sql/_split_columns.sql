CASE WHEN ('0x' || md5(concat('202310:', clan_tag))[:8])::BIGINT % 100 < 80
     THEN 'train' ELSE 'test' END AS split,
CASE WHEN split = 'train'
     THEN (('0x' || md5(concat('fold:202310:', clan_tag))[:8])::BIGINT % 5)::INTEGER END AS fold
