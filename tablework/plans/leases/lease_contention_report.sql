WITH RECURSIVE {{lease_steps}},
with_release AS (
    SELECT *,
           lead(if(wish = 'release', moment, NULL))
               OVER (PARTITION BY resource_name, succeeds ORDER BY turn) AS released_at
    FROM lease_steps
)
SELECT resource_name,
       count(*) FILTER (wish = 'acquire' AND succeeds) AS granted,
       count(*) FILTER (wish = 'acquire' AND NOT succeeds) AS refused,
       count(ended) FILTER (wish = 'acquire' AND succeeds) AS takeovers,
       count(*) FILTER (wish = 'release' AND succeeds) AS released,
       count(*) FILTER (wish = 'release' AND NOT succeeds) AS bad_releases,
       sum(if(wish = 'acquire' AND succeeds, least(ends, released_at) - moment, 0))::bigint
           AS held_seconds
FROM with_release
GROUP BY resource_name
