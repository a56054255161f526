WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, user_session FROM staged_rows
    WHERE origin <> 'feed' AND user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id AS member, b.user_id AS neighbour
    FROM logins AS a JOIN logins AS b USING (user_session)
),
reached AS (
    SELECT user_id AS start, user_id AS member FROM logins
    UNION
    SELECT start, neighbour FROM reached JOIN links USING (member) WHERE start < neighbour
)
SELECT member AS user_id, min(start) AS cluster_id,
       count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY member
