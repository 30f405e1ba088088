-- One close per index and day on which all positive closes agree.
SELECT index_name, date, any_value(close_value) AS close
FROM cleaned_indices
WHERE close_value > 0
GROUP BY index_name, date
HAVING count(DISTINCT close_value) = 1
