-- The twenty titled posts with most down, offensive and spam votes in 2019-2021, with the
-- counts before, during and after that period.
WITH periods AS (
  SELECT PostId,
         CASE WHEN year(CreationDate) BETWEEN 2019 AND 2021 THEN 'during'
              WHEN year(CreationDate) = 2022 THEN 'after'
              ELSE 'before' END AS Period
  FROM votes
  WHERE VoteTypeId IN (3, 4, 12)
), per_post AS (
  SELECT PostId,
         count_if(Period = 'before') AS BeforeCOVIDVotes,
         count_if(Period = 'during') AS DuringCOVIDVotes,
         count_if(Period = 'after') AS AfterCOVIDVotes,
         COUNT(*) AS Votes
  FROM periods
  GROUP BY PostId
)
SELECT p.Title, CAST(CAST(p.CreationDate AS DATE) AS STRING) AS Date, v.*
FROM posts p
JOIN per_post v ON p.Id = v.PostId
WHERE p.Title IS NOT NULL AND p.Title <> '' AND v.DuringCOVIDVotes > 0
ORDER BY v.DuringCOVIDVotes DESC, v.Votes DESC, v.PostId ASC
LIMIT 20
