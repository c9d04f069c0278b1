SELECT application_id, is_default,
       count(*) OVER ()
           / (count(DISTINCT is_default) OVER () * count(*) OVER (PARTITION BY is_default))
           AS weight
FROM {valid_loans}
