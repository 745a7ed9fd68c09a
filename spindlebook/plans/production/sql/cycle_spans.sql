-- The cycles that last from a second to a day, with start and end in whole seconds since the year 1.
SELECT *, date_sub('second', TIMESTAMP '0001-01-01', start_ts) AS start_s,
       date_sub('second', TIMESTAMP '0001-01-01', end_ts) AS end_s
FROM cycles
WHERE end_s - start_s BETWEEN 1 AND 86400
