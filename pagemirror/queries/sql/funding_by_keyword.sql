WITH texts AS (
    SELECT reporting_year, award_amount,
        regexp_extract_all(concat_ws(' ', title, summary_nl, summary_en), '\p{L}+') AS words
    FROM raw_base
),
mentions AS (
    SELECT *, unnest(list_distinct(list_transform(words, lambda w: lower(w)))) AS word FROM texts
)
SELECT word, reporting_year, count(*) AS n_projects,
    coalesce(sum(award_amount), 0)::BIGINT AS total_award
FROM mentions GROUP BY ALL
