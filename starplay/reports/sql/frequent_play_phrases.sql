-- The two-word phrases that make up at least 0.2% of all phrases.
WITH phrases AS (
    SELECT unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
               AS phrase
    FROM (SELECT regexp_extract_all(description, '[A-Za-z]+') AS words FROM play_by_play)
)
SELECT phrase, count(*) AS occurrences
FROM phrases
GROUP BY phrase
HAVING 500 * count(*) >= (SELECT count(*) FROM phrases)
