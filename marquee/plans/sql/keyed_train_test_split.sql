-- 80/20 split by the MD5 of '1:' || tconst.
SELECT tconst, CASE WHEN ('0x' || substr(md5('1:' || tconst), 1, 13))::BIGINT / 4503599627370496.0 < 0.2
                    THEN 'test' ELSE 'train' END AS part
FROM title_catalog
