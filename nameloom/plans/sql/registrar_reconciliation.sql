-- The sales on which controllers and registrar disagree.
-- uses: unique_events
SELECT transaction_hash, subject AS labelhash,
       CASE WHEN event_name = 'NameRenewed' THEN 'renewed' ELSE 'registered' END AS action,
       count(*) FILTER (family = 'registrar') AS registrar_events,
       count(*) FILTER (family = 'controller') AS controller_events,
       max(numbers[1]) FILTER (family = 'registrar') AS registrar_expires,
       max(numbers[if(kind = 'registered_v4', 4, 3)]) FILTER (family = 'controller') AS controller_expires,
       CASE WHEN controller_events = 0 THEN 'registrar_only'
            WHEN registrar_events = 0 THEN 'controller_only'
            WHEN registrar_events <> controller_events THEN 'count_differs'
            WHEN registrar_expires IS DISTINCT FROM controller_expires THEN 'expiry_differs'
       END AS problem
FROM unique_events
WHERE event_name IN ('NameRegistered', 'NameRenewed') AND subject IS NOT NULL
GROUP BY 1, 2, 3
HAVING problem IS NOT NULL
