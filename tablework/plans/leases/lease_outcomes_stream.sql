WITH RECURSIVE {{lease_steps}}
SELECT request_id, resource_name,
       CASE WHEN wish IS NULL THEN 'invalid' WHEN succeeds THEN 'granted' ELSE 'refused' END
           AS outcome,
       holder, to_timestamp(ends) AS lease_end
FROM lease_steps
