-- Every long plus one; null stays null.
SELECT seq, value + 1 AS value FROM long_values
