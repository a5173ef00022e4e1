-- History rows loaded since midnight 80 days before 2024-06-15.
SELECT * FROM weather WHERE loadtime >= TIMESTAMP '2024-03-27 00:00:00'
