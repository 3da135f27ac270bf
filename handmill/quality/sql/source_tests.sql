-- The failures of each source test.
SELECT column_name, test, count(*) FILTER (fails) AS failures FROM $source_verdicts GROUP BY ALL
