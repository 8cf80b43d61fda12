-- Each year's most awarded badge and its share of the year's awards; a tie goes to the
-- smallest name, NULL last.
WITH counts AS (
  SELECT lpad(CAST(year(Date) AS STRING), 4, '0') AS Year, Name, COUNT(*) AS Count
  FROM badges
  WHERE Date IS NOT NULL
  GROUP BY lpad(CAST(year(Date) AS STRING), 4, '0'), Name
), ranked AS (
  SELECT Year, Name, Count / SUM(Count) OVER (PARTITION BY Year) AS MaxPercentage,
         ROW_NUMBER() OVER (PARTITION BY Year ORDER BY Count DESC, Name ASC NULLS LAST) AS rn
  FROM counts
)
SELECT Year, Name, MaxPercentage
FROM ranked
WHERE rn = 1
ORDER BY Year
