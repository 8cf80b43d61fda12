-- The ten users whose questions have the most views in total; questions are summed per
-- owner before the join to users.
SELECT u.Id, u.DisplayName, q.TotalViews
FROM users u
JOIN (SELECT OwnerUserId, SUM(ViewCount) AS TotalViews
      FROM posts
      WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL
      GROUP BY OwnerUserId) q
  ON u.Id = q.OwnerUserId
ORDER BY q.TotalViews DESC NULLS LAST, u.Id ASC
LIMIT 10
