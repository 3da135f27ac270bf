-- The staged results without their copies.
SELECT DISTINCT * FROM hand_results
