-- Numbers written in each commentary text, ISO dates removed first, thousands commas dropped.
WITH fields AS (
    SELECT commentary_id, 'headline' AS field, headline AS text FROM commentaries
    UNION ALL
    SELECT commentary_id, 'summary', summary FROM commentaries
    UNION ALL
    SELECT commentary_id, 'watchout', watchout FROM commentaries
    UNION ALL
    SELECT c.commentary_id, 'observation_' || CAST(i AS VARCHAR), c.key_observations[i]
    FROM commentaries c, range(1, coalesce(len(c.key_observations), 0) + 1) AS r(i)
)
SELECT
    commentary_id,
    field,
    list_transform(
        regexp_extract_all(regexp_replace(text, '\d{4}-\d{2}-\d{2}', '', 'g'), '-?\d+(?:,\d{3})*(?:\.\d+)?'),
        lambda x: CAST(replace(x, ',', '') AS DOUBLE)
    ) AS numbers
FROM fields
WHERE text IS NOT NULL
