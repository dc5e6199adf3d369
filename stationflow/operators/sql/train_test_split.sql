-- Deterministic 80/20 split: MD5 of '7:<row_id>', first 8 hex digits, modulo 100, below 20 is test.
SELECT row_id, (('0x' || substr(md5('7:' || CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 20 AS is_test
FROM regression_rows
