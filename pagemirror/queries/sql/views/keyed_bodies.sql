-- The keyed records of every distinct valid body.
SELECT b.body_hash, b.record_nr, k.*
FROM body_records b JOIN record_keys k ON b.project IS NOT DISTINCT FROM k.project
