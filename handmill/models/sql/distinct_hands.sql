-- The staged hands without their copies.
SELECT DISTINCT * FROM hands
