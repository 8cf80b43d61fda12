-- Posts of every type per calendar year; undated posts form one NULL year.
SELECT lpad(CAST(year(CreationDate) AS STRING), 4, '0') AS Year, COUNT(*) AS TotalNumber
FROM posts
GROUP BY lpad(CAST(year(CreationDate) AS STRING), 4, '0')
ORDER BY Year ASC NULLS FIRST
