-- Each correction, whether it is bad, and whether its batch is void.
SELECT *, bool_or(bad) OVER (PARTITION BY batch_id) AS void
FROM (
    SELECT *, date IS NULL OR shift IS NULL OR mine_id IS NULL OR mine_id NOT IN (SELECT mine_id FROM mines) AS bad
    FROM log_changes
)
