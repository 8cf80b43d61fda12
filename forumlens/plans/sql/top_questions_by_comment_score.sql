-- The ten questions with the highest total comment score, with question and author
-- details; the limit applies after the author match.
SELECT p.Title, CAST(p.CommentCount AS BIGINT) AS CommentCount, p.ViewCount, s.CommentsTotalScore,
       u.DisplayName, u.Reputation, u.Location
FROM (SELECT PostId, SUM(Score) AS CommentsTotalScore FROM comments GROUP BY PostId) s
JOIN posts p ON p.Id = s.PostId
JOIN users u ON u.Id = p.OwnerUserId
WHERE p.PostTypeId = 1
ORDER BY s.CommentsTotalScore DESC NULLS LAST, p.Id ASC
LIMIT 10
