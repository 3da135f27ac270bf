-- Turns `counts`, one row with a column 'model column test' per test, into a row per test.
SELECT split_part(name, ' ', 1) AS model, split_part(name, ' ', 2) AS column_name,
       split_part(name, ' ', 3) AS test, failures
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME name VALUE failures)
