WITH marked AS (
    SELECT *, row_number() OVER entries = 1
              OR order_status IS DISTINCT FROM lag(order_status) OVER entries AS starts_run
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW entries AS (PARTITION BY order_id ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *,
           sum(starts_run::INT) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS run
    FROM marked
)
SELECT order_id, run::INT AS version, order_status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER runs AS valid_to, lead(run) OVER runs IS NULL AS is_current,
       count() AS update_count
FROM numbered GROUP BY order_id, run, order_status
WINDOW runs AS (PARTITION BY order_id ORDER BY run)
