lease_log AS (
    SELECT *, floor(epoch(requested_at))::bigint AS moment,
           CASE WHEN tx_id IS NOT NULL
                 AND (op = 'release' OR op = 'acquire' AND timeout_s IS NOT NULL) THEN op
           END AS wish,
           row_number() OVER (PARTITION BY resource_name ORDER BY requested_at, request_id) AS turn
    FROM lease_requests
),
states AS (
    SELECT DISTINCT resource_name, 0::bigint AS turn, false AS succeeds, NULL::varchar AS holder,
           NULL::bigint AS ends, NULL::bigint AS ended
    FROM lease_log
    UNION ALL
    SELECT states.resource_name, lease_log.turn,
           coalesce(CASE wish WHEN 'acquire' THEN ends IS NULL OR ends < moment
                              WHEN 'release' THEN holder = tx_id END, false) AS wins,
           if(wins, if(wish = 'acquire', tx_id, NULL), holder),
           if(wins, if(wish = 'acquire', moment + timeout_s, NULL), ends),
           ends
    FROM states
    JOIN lease_log
      ON lease_log.resource_name = states.resource_name AND lease_log.turn = states.turn + 1
),
lease_steps AS (FROM lease_log JOIN states USING (resource_name, turn))
