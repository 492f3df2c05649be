-- The records of every distinct valid body.
SELECT md5(body) AS body_hash, generate_subscripts(records, 1)::INTEGER AS record_nr,
    unnest(records) AS project
FROM envelopes
